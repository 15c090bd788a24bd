-- uses: gold_risk_scores
WITH outcomes AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, model_uri, high_risk_flag AS flag,
           lead(major_outage) OVER (PARTITION BY fips_code ORDER BY event_date, state, county)
               AS label
    FROM gold_risk_scores
)
SELECT month_start, model_uri, count(*) AS row_count, sum(label)::BIGINT AS positives,
       coalesce(avg(label) FILTER (flag = 1), 0) AS "precision",
       coalesce(avg(flag) FILTER (label = 1), 0) AS recall,
       coalesce(2 * sum(flag * label) / nullif(sum(flag + label), 0), 0) AS f1,
       sum(flag)::BIGINT AS flagged_count, sum(flag * label)::BIGINT AS true_positives,
       sum(flag * (1 - label))::BIGINT AS false_positives
FROM outcomes
WHERE flag IS NOT NULL AND label IS NOT NULL
GROUP BY month_start, model_uri
