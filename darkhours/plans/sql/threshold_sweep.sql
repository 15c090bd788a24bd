-- uses: holdout_scores
WITH counts AS (
    SELECT model_uri, threshold, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (probability >= threshold) AS flagged_count,
           count(*) FILTER (probability >= threshold AND label = 1) AS true_positives
    FROM (SELECT *, unnest([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95])::DOUBLE
                        AS threshold
          FROM holdout_scores)
    GROUP BY ALL
)
SELECT model_uri, threshold,
       coalesce(true_positives / nullif(flagged_count, 0), 0) AS "precision",
       coalesce(true_positives / nullif(positives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(flagged_count + positives, 0), 0) AS f1,
       flagged_count, true_positives, flagged_count - true_positives AS false_positives
FROM counts
