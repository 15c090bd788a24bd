-- uses: typed_readings
SELECT fips_code, county, state, "sum", run_start_time, source_file, received_at,
       concat_ws(',',
                 CASE WHEN state IS NULL THEN 'null_state' END,
                 CASE WHEN county IS NULL THEN 'null_county' END,
                 CASE WHEN event_timestamp IS NULL THEN 'bad_time' END,
                 CASE WHEN "sum" < 0 THEN 'negative_count' END) AS reasons
FROM typed_readings
WHERE reasons <> ''
