-- uses: gold_risk_scores_disabled
SELECT event_date, fips_code, state, county, risk AS risk_probability,
       (risk >= 0.70)::INT AS high_risk_flag
FROM (
    SELECT *, 1 / (1 + exp(4.5 - 1.5 * max_customers_out::DOUBLE / 5000
                               - 0.4 * rolling_7_day_major_outages)) AS risk
    FROM gold_risk_scores_disabled
)
