-- uses: bronze_rows
WITH files AS (
    SELECT file_name, (2 - row_number() OVER (ORDER BY file_name) % 2)::INT AS wave
    FROM (SELECT DISTINCT file_name FROM outage_csv_lines)
)
SELECT file_name AS source_file, wave,
       count(b.source_file) FILTER (wave = 1) AS rows_after_first,
       count(b.source_file) AS rows_after_second,
       count(b.source_file) AS rows_after_third,
       count(b._rescued_data) AS rescued_rows
FROM files LEFT JOIN bronze_rows b ON b.source_file = file_name
GROUP BY file_name, wave
