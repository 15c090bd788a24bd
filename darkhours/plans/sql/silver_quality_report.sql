-- uses: typed_readings
WITH checks AS (
    SELECT source_file, unnest([
        {rule_name: 'state_present', action: 'drop', fails: state IS NULL},
        {rule_name: 'county_present', action: 'drop', fails: county IS NULL},
        {rule_name: 'time_readable', action: 'drop', fails: event_timestamp IS NULL},
        {rule_name: 'count_not_negative', action: 'drop', fails: "sum" < 0},
        {rule_name: 'fips_present', action: 'warn', fails: fips_code IS NULL},
        {rule_name: 'count_present', action: 'warn', fails: "sum" IS NULL},
        {rule_name: 'names_not_blank', action: 'warn',
         fails: trim(state, ' ') = '' OR trim(county, ' ') = ''}
    ], recursive := true)
    FROM typed_readings
)
SELECT source_file, rule_name, action,
       count(*) FILTER (fails IS NOT TRUE) AS passed,
       count(*) FILTER (fails) AS failed,
       failed / count(*) AS failed_share
FROM checks
GROUP BY source_file, rule_name, action
