-- uses: gold_risk_scores_disabled, logistic_outputs
SELECT d.* REPLACE (probability AS risk_probability, (probability >= 0.70)::INT AS high_risk_flag,
                    'models:/county_risk/1' AS model_uri)
FROM gold_risk_scores_disabled d
LEFT JOIN (FROM logistic_outputs WHERE model_uri = 'models:/county_risk/1' AND purpose = 'scoring')
    USING (event_date, fips_code, state, county)
