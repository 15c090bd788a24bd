-- uses: clean_readings
SELECT event_date, fips_code, state, county,
       count(*) AS outage_observations, avg(customers_out) AS avg_customers_out,
       max(customers_out) AS max_customers_out, sum(customers_out)::BIGINT AS total_customers_out,
       NULL::DOUBLE AS avg_latitude, NULL::DOUBLE AS avg_longitude,
       (max_customers_out >= 5000)::INT AS major_outage
FROM clean_readings
WHERE fips_code IS NOT NULL
GROUP BY event_date, fips_code, state, county
