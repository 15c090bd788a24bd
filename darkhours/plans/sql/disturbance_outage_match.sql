-- uses: disturbance_matches
SELECT disturbance_id, customers_affected, count(fips_code) AS county_day_records,
       count(DISTINCT fips_code) AS counties_observed,
       count(*) FILTER (major_outage = 1) AS major_outages,
       max(max_customers_out) AS worst_observed_outage
FROM disturbance_events LEFT JOIN disturbance_matches USING (disturbance_id)
GROUP BY ALL
