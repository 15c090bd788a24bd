-- The bronze table without the time of ingestion, which differs from run to run.
-- uses: archive_records
SELECT fields[1] AS fips_code, fields[2] AS county, fields[3] AS state,
       CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
            THEN TRY_CAST(fields[4] AS BIGINT) END AS "sum",
       fields[5] AS run_start_time,
       CASE WHEN len(fields) <> 5 OR (fields[4] IS NOT NULL AND "sum" IS NULL)
            THEN line_text END AS _rescued_data,
       file_name AS source_file
FROM archive_records
