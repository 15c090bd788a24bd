-- The holdout as scored by every registered model that passes its trial.
-- uses: time_holdout_split, logistic_outputs, forest_outputs, scoring_model_guards
SELECT model_uri, next_day_major_outage AS label, probability
FROM time_holdout_split
JOIN (FROM logistic_outputs UNION ALL FROM forest_outputs)
    USING (event_date, fips_code, state, county)
JOIN scoring_model_guards USING (model_uri)
WHERE purpose = 'training' AND side = 'test' AND status = 'ok'
