-- uses: clean_readings
WITH states AS (
    SELECT DISTINCT event_date, fips_code, state, county, received_at,
           count(*) OVER so_far AS outage_observations,
           avg(customers_out) OVER so_far AS avg_customers_out,
           max(customers_out) OVER so_far AS max_customers_out,
           sum(customers_out) OVER so_far::BIGINT AS total_customers_out,
           (max(customers_out) OVER so_far >= 5000)::INT AS major_outage
    FROM clean_readings
    WHERE fips_code IS NOT NULL
    WINDOW so_far AS (PARTITION BY event_date, fips_code, state, county ORDER BY received_at)
)
SELECT event_date, fips_code, state, county, row_number() OVER deliveries::INT AS revision,
       * EXCLUDE (event_date, fips_code, state, county),
       revision > 1 AND major_outage IS DISTINCT FROM lag(major_outage) OVER deliveries
           AS label_changed
FROM states
WINDOW deliveries AS (PARTITION BY event_date, fips_code, state, county ORDER BY received_at)
