-- uses: clean_readings
WITH runs AS (
    SELECT fips_code, event_timestamp, count(*) AS copies,
           count(DISTINCT customers_out) AS counts, count(DISTINCT source_file) AS files
    FROM clean_readings
    WHERE fips_code IS NOT NULL
    GROUP BY ALL
)
SELECT fips_code, count(*) AS runs, count(*) FILTER (copies > 1) AS repeated_runs,
       (sum(copies) - count(*))::BIGINT AS extra_rows,
       count(*) FILTER (counts > 1) AS conflicting_runs,
       count(*) FILTER (files > 1) AS cross_file_runs
FROM runs
GROUP BY fips_code
