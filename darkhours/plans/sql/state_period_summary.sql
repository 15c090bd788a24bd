-- uses: gold_county_day_features
SELECT area AS state, period, count(DISTINCT fips_code) AS counties_observed,
       count(*) AS county_day_records, sum(major_outage) / count(major_outage) AS major_outage_rate,
       sum(daily_mean) / count(daily_mean) AS avg_customers_out,
       max(daily_peak) AS worst_observed_outage
FROM (
    SELECT *, unnest([strftime(event_date, '%Y-%m'), strftime(event_date, '%Y'), 'all']) AS period
    FROM (SELECT event_date, fips_code, major_outage, avg_customers_out AS daily_mean,
                 max_customers_out AS daily_peak, unnest([state, 'all']) AS area
          FROM gold_county_day_features)
)
GROUP BY area, period
