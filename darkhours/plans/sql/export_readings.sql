-- The records of the utilities' export files under the main feed's column names.
WITH files AS (
    SELECT file_name,
           [[nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
             FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN regexp_split_to_array(csv_text, '\r?\n')
            IF regexp_matches(line, '\S')] AS lines
    FROM utility_exports
),
records AS (SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS fields FROM files),
chosen AS (
    SELECT file_name,
           [fields[[list_position(header, name) FOR name IN names IF list_contains(header, name)][1]]
            FOR names IN [
                ['fips_code', 'FIPS', 'fips', 'county_fips'],
                ['run_start_time', 'event_timestamp', 'Run Start Time', 'timestamp', 'date', 'Date'],
                ['state', 'State', 'STATE'],
                ['county', 'County', 'COUNTY', 'county_name'],
                ['customers_out', 'Customers Out', 'customers_out_count', 'outage_count', 'sum'],
                ['latitude', 'Latitude', 'lat'],
                ['longitude', 'Longitude', 'lon', 'lng'],
                ['utility', 'Utility', 'provider', 'Provider']
            ]] AS field
    FROM records
)
SELECT field[1] AS fips_code, field[2] AS run_start_time, field[3] AS state, field[4] AS county,
       TRY_CAST(regexp_extract(replace(field[5], ',', ''), '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
           AS "sum",
       TRY_CAST(field[6] AS DOUBLE) AS latitude, TRY_CAST(field[7] AS DOUBLE) AS longitude,
       field[8] AS utility, file_name AS source_file
FROM chosen
