-- Per delivery: the newest event of all earlier deliveries.
-- uses: clean_readings
SELECT received_at,
       max(max(event_timestamp))
           OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS previous_latest_event
FROM clean_readings
GROUP BY received_at
