-- uses: gold_county_day_features
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, count(*) AS county_day_records,
       count(major_outage) AS labelled_records, count(*) FILTER (major_outage = 1) AS major_outages,
       avg(major_outage) AS major_outage_rate
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM gold_county_day_features)
GROUP BY ALL
