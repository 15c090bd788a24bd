-- uses: threshold_sweep
SELECT *
FROM threshold_sweep
QUALIFY row_number()
    OVER (PARTITION BY model_uri ORDER BY f1 DESC, "precision" DESC, recall DESC, threshold) = 1
