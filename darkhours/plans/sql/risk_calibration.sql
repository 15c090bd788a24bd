-- uses: holdout_scores
SELECT model_uri, least(floor(probability * 10), 9)::INT AS band, count(*) AS row_count,
       avg(probability) AS avg_probability, avg(label) AS observed_rate,
       avg(pow(probability - label, 2)) AS brier_score
FROM holdout_scores
GROUP BY ALL
