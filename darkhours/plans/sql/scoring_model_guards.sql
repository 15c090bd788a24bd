-- uses: logistic_outputs, forest_outputs
WITH trials AS (
    SELECT model_uri, count(*) AS rows_scored,
           count(*) FILTER (probability < 0 OR probability > 1) AS rows_out_of_range,
           min(probability) AS min_probability, max(probability) AS max_probability
    FROM (FROM logistic_outputs UNION ALL FROM forest_outputs) JOIN risk_models USING (model_uri)
    WHERE purpose = 'scoring' AND class_count >= 2
    GROUP BY model_uri
)
SELECT model_uri,
       CASE WHEN model_name NOT IN ('logistic_regression', 'random_forest') THEN 'no_probabilities'
            WHEN class_count < 2 THEN 'not_binary'
            WHEN rows_out_of_range > 0 THEN 'out_of_range'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN coalesce(rows_scored, 0) ELSE rows_scored END AS rows_scored,
       CASE WHEN status = 'ok' THEN 0 ELSE rows_out_of_range END AS rows_out_of_range,
       min_probability, max_probability
FROM risk_models LEFT JOIN trials USING (model_uri)
