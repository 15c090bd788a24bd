-- uses: county_histories
SELECT * EXCLUDE (purpose, label_date)
FROM county_histories
WHERE purpose = 'training' AND next_day_major_outage IS NOT NULL
