-- uses: clean_readings, delivery_marks
WITH lagging AS (
    SELECT *, epoch(previous_latest_event) - epoch(event_timestamp) AS behind
    FROM clean_readings JOIN delivery_marks USING (received_at)
)
SELECT received_at, count(*) AS row_count, previous_latest_event,
       count(*) FILTER (behind > 0) AS late_rows,
       count(*) FILTER (behind > 86400) AS late_over_1_day,
       count(*) FILTER (behind > 30 * 86400) AS late_over_30_days,
       count(*) FILTER (behind > 90 * 86400) AS late_over_90_days,
       floor(max(behind) FILTER (behind > 0) / 60)::BIGINT AS max_lateness_minutes
FROM lagging
GROUP BY received_at, previous_latest_event
