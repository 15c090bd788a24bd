-- uses: outage_runs
WITH breaks AS (
    SELECT *, event_timestamp - lag(event_timestamp)
                  OVER (PARTITION BY fips_code ORDER BY event_timestamp) AS pause
    FROM outage_runs
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE)
                  OVER (PARTITION BY fips_code ORDER BY event_timestamp) AS episode
    FROM breaks
)
SELECT fips_code, min(event_timestamp) AS started_at,
       max(event_timestamp) + INTERVAL 15 MINUTE AS ended_at, count(*) AS runs,
       max(level) AS peak_customers_out,
       first(event_timestamp ORDER BY level DESC, event_timestamp) AS peak_at,
       sum(level) / 4 AS customer_hours
FROM numbered
GROUP BY fips_code, episode
