-- uses: gold_county_rankings
SELECT row_number() OVER (ORDER BY worst_observed_outage DESC, fips_code, state, county)::INT
           AS place,
       * EXCLUDE (avg_risk_probability)
FROM gold_county_rankings
WHERE worst_observed_outage IS NOT NULL
QUALIFY place <= 10
