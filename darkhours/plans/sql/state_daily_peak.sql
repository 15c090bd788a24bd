-- uses: clean_readings
WITH levels AS (
    SELECT state, event_date, event_timestamp, fips_code, max(customers_out) AS level
    FROM clean_readings
    WHERE fips_code IS NOT NULL AND customers_out IS NOT NULL
    GROUP BY ALL
)
SELECT state, event_date, sum(level)::BIGINT AS peak_customers_out, event_timestamp AS peak_at,
       count(*) AS counties_at_peak
FROM levels
GROUP BY state, event_date, event_timestamp
QUALIFY row_number()
    OVER (PARTITION BY state, event_date ORDER BY sum(level) DESC, event_timestamp) = 1
