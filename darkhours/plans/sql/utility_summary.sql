-- uses: silver_utility_reports
SELECT coalesce(nullif(upper(trim(utility, ' ')), ''), 'unknown') AS utility, count(*) AS reports,
       count(DISTINCT fips_code) AS counties_observed, avg(customers_out) AS avg_customers_out,
       max(customers_out) AS worst_observed_outage,
       min(event_timestamp) AS first_report, max(event_timestamp) AS last_report
FROM (SELECT DISTINCT ON (report_id) * FROM silver_utility_reports)
GROUP BY 1
