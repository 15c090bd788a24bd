-- uses: gold_county_day_features
WITH seen AS (
    SELECT fips_code, event_date, max(max_customers_out) AS peak, true AS present
    FROM gold_county_day_features
    GROUP BY ALL
),
calendar AS (
    SELECT fips_code,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM seen
    GROUP BY fips_code
),
filled AS (
    SELECT fips_code, event_date, coalesce(present, false) AS observed,
           CASE WHEN present THEN peak ELSE 0 END AS max_customers_out,
           (max_customers_out >= 5000)::INT AS major_outage
    FROM calendar LEFT JOIN seen USING (fips_code, event_date)
)
SELECT *,
       coalesce(max(max_customers_out) OVER week_before, 0) AS prior_7_day_max_customers_out,
       coalesce(sum(major_outage) OVER week_before, 0)::BIGINT AS prior_7_day_major_outages,
       lead(major_outage) OVER (PARTITION BY fips_code ORDER BY event_date) AS next_day_major_outage
FROM filled
WINDOW week_before AS (PARTITION BY fips_code ORDER BY event_date
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
