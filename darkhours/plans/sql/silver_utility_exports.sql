-- uses: clean_readings of export_readings
SELECT event_timestamp, event_date, fips_code, state, county, customers_out,
       latitude, longitude, utility, source_file
FROM clean_readings_of_export_readings
