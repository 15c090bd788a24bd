-- uses: holdout_scores
WITH ranked AS (
    SELECT *, probability >= 0.70 AS flagged,
           rank() OVER (PARTITION BY model_uri, state ORDER BY probability)
           + (count(*) OVER (PARTITION BY model_uri, state, probability) - 1) / 2 AS mean_rank
    FROM holdout_scores
)
SELECT model_uri, state, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (flagged) AS flagged_count,
       coalesce(avg(label) FILTER (flagged), 0) AS "precision",
       coalesce(avg(flagged::INT) FILTER (label = 1), 0) AS recall,
       (sum(mean_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * (row_count - positives), 0) AS roc_auc
FROM ranked
GROUP BY model_uri, state
