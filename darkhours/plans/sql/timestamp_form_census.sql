-- uses: typed_readings
SELECT source_file,
       CASE WHEN run_start_time IS NULL THEN 'missing'
            WHEN event_timestamp IS NULL THEN 'unreadable'
            WHEN run_start_time LIKE '%/%:%' THEN 'us_datetime'
            WHEN run_start_time LIKE '%/%' THEN 'us_date'
            WHEN run_start_time LIKE '%:%' THEN 'iso_datetime'
            ELSE 'iso_date' END AS time_form,
       count(*) AS row_count, min(event_timestamp) AS earliest, max(event_timestamp) AS latest
FROM typed_readings
GROUP BY ALL
