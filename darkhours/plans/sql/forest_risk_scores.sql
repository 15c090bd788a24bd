-- uses: gold_county_day_features, forest_outputs
SELECT event_date, fips_code, state, county, probability AS risk_probability,
       (probability >= 0.70)::INT AS high_risk_flag, 'models:/county_risk/2' AS model_uri
FROM gold_county_day_features
LEFT JOIN (FROM forest_outputs WHERE model_uri = 'models:/county_risk/2' AND purpose = 'scoring')
    USING (event_date, fips_code, state, county)
