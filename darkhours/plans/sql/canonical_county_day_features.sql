-- uses: clean_readings, clean_readings of itemized_readings
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN fips_code NOT IN (SELECT fips_code FROM counties)
              AND '0' || fips_code IN (SELECT fips_code FROM counties)
             THEN '0' || fips_code ELSE fips_code END AS fips_code)
    FROM (FROM clean_readings UNION ALL BY NAME FROM clean_readings_of_itemized_readings)
    WHERE fips_code IS NOT NULL
), standing AS (
    FROM repaired
    QUALIFY row_number() OVER (PARTITION BY fips_code, event_timestamp, utility_id
                               ORDER BY received_at DESC, customers_out DESC NULLS LAST) = 1
        AND (utility_id IS NOT NULL
             OR count(utility_id) OVER (PARTITION BY fips_code, event_timestamp) = 0)
), runs AS (
    SELECT event_date, fips_code, event_timestamp, sum(customers_out) AS level
    FROM standing GROUP BY ALL
)
SELECT event_date, fips_code, state, county, count(*) AS outage_observations,
       avg(level) AS avg_customers_out, max(level)::BIGINT AS max_customers_out,
       sum(level)::BIGINT AS total_customers_out, (max(level) >= 5000)::INT AS major_outage
FROM runs LEFT JOIN counties USING (fips_code)
GROUP BY event_date, fips_code, state, county
