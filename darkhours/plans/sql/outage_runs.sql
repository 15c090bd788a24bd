-- One level per county and collection run with an outage.
-- uses: clean_readings
SELECT fips_code, event_timestamp, max(customers_out) AS level
FROM clean_readings
WHERE fips_code IS NOT NULL AND customers_out > 0
GROUP BY ALL
