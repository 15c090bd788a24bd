-- uses: gold_risk_scores_disabled, county_day_weather
WITH odds AS (
    SELECT 'severity' AS model_name, event_date, fips_code, state, county,
           -3 + max_customers_out / 4000 + outage_observations / 50 - total_customers_out / 1000000
              + avg_customers_out / 8000 AS z
    FROM gold_risk_scores_disabled
    UNION ALL
    SELECT 'wind', event_date, fips_code, state, county,
           -5 + wind_gust_ms / 6 + rolling_7_day_major_outages / 2
    FROM gold_risk_scores_disabled
    JOIN county_day_weather USING (event_date, fips_code, state, county)
)
SELECT * EXCLUDE (z), 1 / (1 + exp(-z)) AS risk_probability,
       (risk_probability >= 0.7)::INT AS high_risk_flag
FROM odds
