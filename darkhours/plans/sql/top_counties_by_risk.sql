-- uses: gold_county_rankings
SELECT row_number()
           OVER (ORDER BY round(avg_risk_probability, 9) DESC, fips_code, state, county)::INT AS place,
       state, fips_code, county, observed_days, major_outage_rate, avg_risk_probability
FROM gold_county_rankings
WHERE avg_risk_probability IS NOT NULL
QUALIFY place <= 10
