-- uses: holdout_scores, training_frame
WITH forecasts AS (
    SELECT label,
           unnest([model_uri, 'major_today', 'peak_today', 'recent_major_outages', 'recent_peak'])
               AS forecast,
           unnest([probability, major_outage, max_customers_out, rolling_7_day_major_outages,
                   rolling_7_day_max_customers_out]) AS score
    FROM holdout_scores JOIN training_frame USING (event_date, fips_code, state, county)
    WHERE model_uri = 'models:/county_risk/1'
),
ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY forecast ORDER BY score DESC) AS precision_here,
           sum(1 - label) OVER (PARTITION BY forecast ORDER BY score)
           - sum(1 - label) OVER (PARTITION BY forecast, score) / 2 AS negatives_beaten
    FROM forecasts
)
SELECT forecast, forecast LIKE 'models:%' AS is_model, count(*) AS row_count,
       sum(label)::BIGINT AS positives,
       avg(negatives_beaten) FILTER (label = 1) / nullif(sum(1 - label), 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY forecast
