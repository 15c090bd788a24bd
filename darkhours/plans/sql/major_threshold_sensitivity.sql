-- uses: gold_county_day_features
SELECT state, threshold, count(max_customers_out) AS labelled_records,
       count(*) FILTER (max_customers_out >= threshold) AS major_outages,
       count(DISTINCT fips_code) FILTER (max_customers_out >= threshold) AS counties_affected,
       major_outages / nullif(labelled_records, 0) AS major_outage_rate
FROM (SELECT *, unnest([500, 1000, 2500, 5000, 10000, 25000])::BIGINT AS threshold
      FROM gold_county_day_features)
GROUP BY state, threshold
