-- Each county-day's features twice: for scoring, and for training, which drops incomplete days.
-- uses: gold_county_day_features
SELECT purpose, event_date, fips_code, state, county,
       outage_observations, avg_customers_out, max_customers_out, total_customers_out,
       month(event_date)::INT AS event_month,
       (isodow(event_date) - 1)::INT AS event_day_of_week,
       coalesce(lag(major_outage) OVER timeline, 0) AS previous_major_outage,
       coalesce(lag(max_customers_out) OVER timeline, 0) AS previous_max_customers_out,
       coalesce(lag(avg_customers_out) OVER timeline, 0) AS previous_avg_customers_out,
       coalesce(lag(total_customers_out) OVER timeline, 0) AS previous_total_customers_out,
       coalesce(lag(outage_observations) OVER timeline, 0) AS previous_outage_observations,
       coalesce(max(max_customers_out) OVER three, 0) AS rolling_3_day_max_customers_out,
       coalesce(avg(avg_customers_out) OVER three, 0) AS rolling_3_day_avg_customers_out,
       coalesce(sum(major_outage) OVER three, 0)::BIGINT AS rolling_3_day_major_outages,
       coalesce(max(max_customers_out) OVER seven, 0) AS rolling_7_day_max_customers_out,
       coalesce(avg(avg_customers_out) OVER seven, 0) AS rolling_7_day_avg_customers_out,
       coalesce(sum(major_outage) OVER seven, 0)::BIGINT AS rolling_7_day_major_outages,
       coalesce(event_date - lag(event_date) OVER timeline, 0)::INT
           AS days_since_previous_observation,
       major_outage,
       lead(major_outage) OVER timeline AS next_day_major_outage,
       lead(event_date) OVER timeline AS label_date
FROM (SELECT *, unnest(['scoring', 'training']) AS purpose FROM gold_county_day_features)
WHERE purpose = 'scoring' OR major_outage IS NOT NULL
WINDOW timeline AS (PARTITION BY purpose, fips_code ORDER BY event_date, state, county),
       three AS (timeline ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       seven AS (timeline ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
