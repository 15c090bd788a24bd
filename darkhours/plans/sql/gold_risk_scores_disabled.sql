-- uses: county_histories
SELECT * EXCLUDE (purpose, next_day_major_outage, label_date),
       NULL::DOUBLE AS risk_probability, NULL::INT AS high_risk_flag,
       'model_scoring_disabled' AS model_uri
FROM county_histories
WHERE purpose = 'scoring'
