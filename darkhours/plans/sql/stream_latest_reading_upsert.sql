-- uses: clean_readings
SELECT fips_code, event_timestamp, customers_out, source_file, received_at
FROM clean_readings
WHERE fips_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips_code, event_timestamp
                           ORDER BY received_at DESC, customers_out DESC NULLS LAST, source_file) = 1
