-- uses: gold_risk_scores
SELECT state, fips_code, county, count(*) AS observed_days,
       sum(major_outage) / count(major_outage) AS major_outage_rate,
       sum(avg_customers_out) / count(avg_customers_out) AS avg_customers_out,
       max(max_customers_out) AS worst_observed_outage,
       sum(risk_probability) / count(risk_probability) AS avg_risk_probability
FROM gold_risk_scores
GROUP BY ALL
