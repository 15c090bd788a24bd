-- uses: holdout_scores
SELECT model_uri, actual, predicted,
       count(*) FILTER (label = actual AND (probability > 0.5)::INT = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM holdout_scores)
GROUP BY ALL
