-- uses: clean_readings
SELECT fips_code, event_date, received_at, event_timestamp, customers_out
FROM clean_readings
WHERE fips_code IS NOT NULL AND customers_out >= 5000
QUALIFY row_number() OVER (PARTITION BY fips_code, event_date
                           ORDER BY received_at, event_timestamp, customers_out DESC) = 1
