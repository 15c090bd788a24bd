-- uses: holdout_scores
WITH classes AS (
    SELECT model_uri, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND predicted = class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, (probability > 0.5)::INT AS predicted, unnest([0, 1]) AS class
          FROM holdout_scores)
    GROUP BY model_uri, class
)
SELECT model_uri, ['No Major Outage', 'Major Outage'][class + 1] AS report_row,
       p AS "precision", r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT model_uri, unnest(['accuracy', 'macro avg', 'weighted avg']),
       unnest([sum(correct) / sum(support), avg(p), sum(p * support) / sum(support)]),
       unnest([sum(correct) / sum(support), avg(r), sum(r * support) / sum(support)]),
       unnest([sum(correct) / sum(support), avg(f), sum(f * support) / sum(support)]),
       sum(support)::BIGINT
FROM classes
GROUP BY model_uri
