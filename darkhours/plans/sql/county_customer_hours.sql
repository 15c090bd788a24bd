-- uses: outage_runs
SELECT fips_code, year(event_timestamp)::INT AS event_year, count(*) AS runs,
       sum(level) / 4 AS customer_hours,
       CASE WHEN customers_served > 0 THEN customer_hours * 60 / customers_served END
           AS minutes_per_customer
FROM outage_runs LEFT JOIN counties USING (fips_code)
GROUP BY fips_code, event_year, customers_served
