-- uses: clean_readings, silver_quarantine, gold_county_day_features
SELECT (SELECT count(*) FROM outage_readings) AS raw_records,
       count(*) AS clean_records,
       (SELECT count(*) FROM silver_quarantine) AS dropped_records,
       count(*) - count(fips_code) AS records_without_fips,
       (SELECT coalesce(sum(outage_observations), 0)::BIGINT FROM gold_county_day_features)
           AS aggregated_records,
       (SELECT count(*) FROM gold_county_day_features) AS county_day_records,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM clean_readings
