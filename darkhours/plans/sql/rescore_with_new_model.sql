-- uses: gold_risk_scores, forest_risk_scores
SELECT state, fips_code, county, count(o.risk_probability) AS scored_days,
       avg(o.risk_probability) AS old_avg_risk, avg(n.risk_probability) AS new_avg_risk,
       count(*) FILTER (o.high_risk_flag = 0 AND n.high_risk_flag = 1) AS newly_flagged_days,
       count(*) FILTER (o.high_risk_flag = 1 AND n.high_risk_flag = 0) AS cleared_days,
       count(*) FILTER (o.high_risk_flag = 1 AND n.high_risk_flag = 1) AS still_flagged_days
FROM gold_risk_scores o JOIN forest_risk_scores n USING (event_date, fips_code, state, county)
GROUP BY ALL
