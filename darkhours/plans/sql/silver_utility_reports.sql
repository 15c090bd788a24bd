-- uses: clean_readings of report_readings
SELECT report_id, event_timestamp, event_date, fips_code, state, county, customers_out,
       latitude, longitude, utility
FROM clean_readings_of_report_readings
