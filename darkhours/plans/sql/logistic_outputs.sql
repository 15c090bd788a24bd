-- Every registered logistic model's value for every complete county-day.
-- uses: feature_values
SELECT model_uri, purpose, event_date, fips_code, state, county,
       1 / (1 + exp(least(700, -intercept - sum(
           weight * (amount - center) / coalesce(nullif(spread, 0), 1) ORDER BY feature))))
           AS probability
FROM feature_values
JOIN risk_model_terms USING (feature)
JOIN risk_models USING (model_uri)
WHERE model_name = 'logistic_regression'
GROUP BY model_uri, purpose, event_date, fips_code, state, county, intercept
