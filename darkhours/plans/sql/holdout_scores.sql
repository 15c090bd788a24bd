-- uses: time_holdout_split, logistic_outputs
SELECT model_uri, event_date, fips_code, state, county, next_day_major_outage AS label, probability
FROM time_holdout_split JOIN logistic_outputs USING (event_date, fips_code, state, county)
WHERE purpose = 'training' AND side = 'test'
