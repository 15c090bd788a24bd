-- uses: silver_outages, silver_utility_reports, silver_utility_exports
SELECT event_date, fips_code, state, county,
       count(*) AS outage_observations, avg(customers_out) AS avg_customers_out,
       max(customers_out) AS max_customers_out, sum(customers_out)::BIGINT AS total_customers_out,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       (max_customers_out >= 5000)::INT AS major_outage, count(DISTINCT source)::INT AS sources
FROM (
    SELECT 'feed' AS source, * FROM silver_outages
    UNION ALL BY NAME SELECT 'reports' AS source, * FROM silver_utility_reports
    UNION ALL BY NAME SELECT 'exports' AS source, * FROM silver_utility_exports
)
WHERE fips_code IS NOT NULL
GROUP BY event_date, fips_code, state, county
