-- uses: outage_runs
WITH county_days AS (
    SELECT fips_code, event_timestamp::DATE AS event_date, year(event_timestamp) AS event_year,
           sum(level) * 15 / any_value(customers_served) AS minutes_per_customer
    FROM outage_runs JOIN counties USING (fips_code)
    WHERE customers_served > 0
    GROUP BY ALL
),
bars AS (
    SELECT fips_code, years.event_year,
           exp(avg(ln(minutes_per_customer)) + 2.5 * stddev_samp(ln(minutes_per_customer))) AS bar
    FROM (SELECT DISTINCT fips_code, event_year FROM county_days) years
    JOIN county_days earlier USING (fips_code)
    WHERE years.event_year - earlier.event_year BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT fips_code, event_date, minutes_per_customer, bar AS major_event_threshold,
       round(minutes_per_customer / bar, 9) > 1 AS is_major_event_day
FROM county_days LEFT JOIN bars USING (fips_code, event_year)
