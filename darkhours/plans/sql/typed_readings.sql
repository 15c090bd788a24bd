-- Every reading with its time parsed, where that is possible.
SELECT *,
       CASE WHEN regexp_matches(run_start_time, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(run_start_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE try_strptime(run_start_time, ['%m/%d/%Y %H:%M', '%m/%d/%Y'])
       END AS event_timestamp
FROM outage_readings
