-- By the rank sum of the positives, with tied rows sharing their mean rank.
-- uses: holdout_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_uri ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_uri, probability) - 1) / 2 AS mean_rank
    FROM holdout_scores
)
SELECT model_uri, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM ranked
GROUP BY model_uri
