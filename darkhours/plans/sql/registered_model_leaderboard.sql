-- uses: usable_model_scores
WITH ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY model_uri ORDER BY probability DESC) AS precision_here,
           sum(1 - label) OVER (PARTITION BY model_uri ORDER BY probability)
           - sum(1 - label) OVER (PARTITION BY model_uri, probability) / 2 AS negatives_beaten
    FROM usable_model_scores
),
areas AS (
    SELECT model_uri,
           avg(negatives_beaten) FILTER (label = 1) / nullif(sum(1 - label), 0) AS roc_auc,
           avg(precision_here) FILTER (label = 1) AS average_precision
    FROM ranked
    GROUP BY model_uri
),
steps AS (
    SELECT model_uri, threshold, count(*) FILTER (probability >= threshold) AS flagged,
           count(*) FILTER (probability >= threshold AND label = 1) AS hits,
           coalesce(2 * hits / nullif(flagged + sum(label), 0), 0) AS f,
           coalesce(hits / nullif(flagged, 0), 0) AS p, coalesce(hits / nullif(sum(label), 0), 0) AS r
    FROM (SELECT *, unnest([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95])::DOUBLE
                        AS threshold
          FROM usable_model_scores)
    GROUP BY model_uri, threshold
),
best AS (
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY f DESC, p DESC, r DESC, threshold) = 1
)
SELECT model_uri, model_name, feature_set, roc_auc, average_precision, threshold AS best_threshold,
       f AS best_threshold_f1, p AS best_threshold_precision, r AS best_threshold_recall,
       row_number() OVER (ORDER BY f DESC, registered_at, model_uri)::INT AS model_rank
FROM risk_models JOIN areas USING (model_uri) JOIN best USING (model_uri)
