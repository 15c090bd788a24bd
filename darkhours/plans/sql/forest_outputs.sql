-- Every registered forest's value for every complete county-day, by walking down its trees.
-- uses: feature_values
WITH RECURSIVE walk AS (
    SELECT purpose, event_date, fips_code, state, county,
           unnest((SELECT list({model_uri: model_uri, tree_no: tree_no, node_no: node_no})
                   FROM risk_model_nodes JOIN risk_models USING (model_uri)
                   WHERE node_no = 0 AND model_name = 'random_forest'), recursive := true)
    FROM feature_values
    WHERE feature = 'event_month'
    UNION ALL
    SELECT purpose, event_date, fips_code, state, county, model_uri, tree_no,
           CASE WHEN amount <= cut THEN left_no ELSE right_no END
    FROM walk
    JOIN risk_model_nodes USING (model_uri, tree_no, node_no)
    JOIN feature_values USING (purpose, event_date, fips_code, state, county, feature)
    WHERE left_no <> -1
)
SELECT model_uri, purpose, event_date, fips_code, state, county, avg(probability) AS probability
FROM walk JOIN risk_model_nodes USING (model_uri, tree_no, node_no)
WHERE left_no = -1
GROUP BY ALL
