-- The archived files' lines after the header, each with its list of fields.
WITH lines AS (
    SELECT file_name, line_text
    FROM outage_csv_lines
    WHERE regexp_matches(line_text, '\S')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
)
SELECT file_name, line_text,
       [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM lines
