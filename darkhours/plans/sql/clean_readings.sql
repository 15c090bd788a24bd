-- The valid readings with standard names; all other columns are passed on.
-- uses: typed_readings
SELECT * EXCLUDE (state, county, "sum", run_start_time),
       event_timestamp::DATE AS event_date,
       upper(trim(state, ' ')) AS state,
       regexp_replace(
           array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(county, ' '), ' ')],
               ' '),
           '\s+County$', '') AS county,
       "sum" AS customers_out
FROM typed_readings
WHERE state IS NOT NULL AND county IS NOT NULL AND event_timestamp IS NOT NULL
  AND coalesce("sum", 0) >= 0
