-- The utilities' reports under the main feed's column names.
SELECT report_id, county_fips AS fips_code, county_name AS county, state,
       TRY_CAST(regexp_extract(replace(customers_out, ',', ''), '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
           AS "sum",
       event_timestamp AS run_start_time,
       TRY_CAST(lat AS DOUBLE) AS latitude, TRY_CAST(lng AS DOUBLE) AS longitude,
       provider AS utility
FROM utility_reports
