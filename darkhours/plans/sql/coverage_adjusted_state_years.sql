-- uses: gold_county_day_features
WITH years AS (
    SELECT state, year(event_date)::INT AS event_year, count(*) AS county_day_records,
           avg(major_outage) AS major_outage_rate,
           sum(total_customers_out)::BIGINT AS total_customers_out
    FROM gold_county_day_features
    GROUP BY ALL
),
covered AS (
    SELECT *, (SELECT max(coverage_pct) FROM coverage_history c
               WHERE upper(trim(c.state, ' ')) = years.state AND coverage_year = event_year
                 AND coverage_pct > 0 AND coverage_pct <= 100) AS coverage_pct
    FROM years
)
SELECT *, total_customers_out * 100 / coverage_pct AS adjusted_total_customers_out FROM covered
