-- uses: gold_county_day_features
WITH thresholds AS (
    SELECT state,
           list_sort(list(max_customers_out))[(95 * count(*) + 99) // 100] AS state_threshold
    FROM gold_county_day_features
    WHERE max_customers_out IS NOT NULL
    GROUP BY state
)
SELECT event_date, fips_code, state, county, max_customers_out, major_outage, state_threshold,
       (max_customers_out >= state_threshold)::INT AS state_major_outage
FROM gold_county_day_features LEFT JOIN thresholds USING (state)
