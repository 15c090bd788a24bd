-- uses: training_frame
SELECT next_day_major_outage, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM training_frame) AS share,
       (SELECT count(*) / count(DISTINCT next_day_major_outage) FROM training_frame) / count(*)
           AS balanced_weight
FROM training_frame
GROUP BY next_day_major_outage
