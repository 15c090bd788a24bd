-- The mean, over the positives, of the precision at their own probability.
-- uses: holdout_scores
SELECT model_uri, count(*) FILTER (label = 1) AS positives, avg(label) AS base_rate,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY model_uri ORDER BY probability DESC) AS precision_here
      FROM holdout_scores)
GROUP BY model_uri
