-- uses: gold_risk_scores, feature_values
WITH contributions AS (
    SELECT event_date, fips_code, state, county, risk_probability, feature, amount AS feature_value,
           weight * (amount - center) / coalesce(nullif(spread, 0), 1) AS contribution
    FROM gold_risk_scores
    JOIN feature_values USING (event_date, fips_code, state, county)
    JOIN risk_model_terms USING (model_uri, feature)
    WHERE high_risk_flag = 1 AND purpose = 'scoring'
)
SELECT event_date, fips_code, state, county, risk_probability,
       row_number() OVER (PARTITION BY event_date, fips_code, state, county
                          ORDER BY contribution DESC, feature)::INT AS reason_no,
       feature, feature_value, contribution
FROM contributions
WHERE contribution > 0
QUALIFY reason_no <= 3
