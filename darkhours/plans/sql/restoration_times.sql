-- uses: clean_readings
WITH runs AS (
    SELECT fips_code, event_timestamp AS moment, max(customers_out) AS level
    FROM clean_readings WHERE fips_code IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY fips_code ORDER BY moment) AS gap
    FROM runs WHERE level IS DISTINCT FROM 0
), dated AS (
    SELECT *, max(moment) FILTER (gap IS NULL OR gap > INTERVAL 195 MINUTES)
        OVER (PARTITION BY fips_code ORDER BY moment) AS started_at
    FROM gaps
), outages AS (
    SELECT fips_code, started_at, first(moment ORDER BY level DESC NULLS LAST, moment) AS peak_at,
           max(level) AS peak_customers_out,
           max(moment) + INTERVAL 195 MINUTES > (SELECT max(moment) FROM runs) AS is_ongoing
    FROM dated GROUP BY fips_code, started_at
), after_peak AS (
    SELECT outages.*, coalesce(level, peak_customers_out) AS level,
           CASE WHEN NOT is_ongoing THEN floor(epoch(moment - peak_at) / 60)::BIGINT + 15 END
               AS minutes_out
    FROM outages JOIN dated USING (fips_code, started_at)
    WHERE peak_customers_out >= 5000 AND moment >= peak_at
)
SELECT fips_code, started_at, peak_at, peak_customers_out, is_ongoing,
       max(minutes_out) FILTER (level > peak_customers_out / 2) AS minutes_to_50_percent,
       max(minutes_out) FILTER (level > peak_customers_out / 10) AS minutes_to_90_percent,
       max(minutes_out) AS minutes_to_100_percent
FROM after_peak
GROUP BY ALL
