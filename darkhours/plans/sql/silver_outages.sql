-- uses: clean_readings
SELECT event_timestamp, event_date, fips_code, state, county, customers_out,
       NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::VARCHAR AS utility,
       source_file, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS processing_time
FROM clean_readings
