-- uses: time_holdout_split, feature_values, feature_names
WITH amounts AS (
    FROM time_holdout_split JOIN feature_values USING (event_date, fips_code, state, county)
    WHERE purpose = 'training'
)
SELECT feature,
       avg(amount) FILTER (side = 'train') AS train_mean,
       stddev_pop(amount) FILTER (side = 'train') AS train_std,
       avg(amount) FILTER (side = 'test') AS test_mean,
       stddev_pop(amount) FILTER (side = 'test') AS test_std,
       (test_mean - train_mean) / nullif(train_std, 0) AS shift
FROM feature_names LEFT JOIN amounts USING (feature)
GROUP BY feature
