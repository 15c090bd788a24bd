-- uses: gold_county_day_features, disturbance_matches
SELECT event_date, fips_code, state, county, max_customers_out, outage_observations
FROM gold_county_day_features
ANTI JOIN disturbance_matches USING (event_date, fips_code, state, county)
WHERE major_outage = 1
