-- uses: gold_risk_scores
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
       date_trunc('month', event_date)::DATE AS month_start,
       count(DISTINCT fips_code) AS counties_observed, count(*) AS county_day_records,
       count(*) FILTER (high_risk_flag = 1) AS high_risk_days,
       avg(major_outage) AS major_outage_rate, avg(risk_probability) AS avg_risk_probability
FROM gold_risk_scores JOIN counties USING (fips_code)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
