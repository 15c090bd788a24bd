-- uses: gold_county_day_features
SELECT event_date, fips_code, d.state, d.county, max_customers_out, major_outage, population,
       CASE WHEN population > 0 THEN (population + 19) // 20 ELSE 5000 END AS population_threshold,
       (max_customers_out >= population_threshold)::INT AS population_major_outage
FROM gold_county_day_features d LEFT JOIN counties USING (fips_code)
