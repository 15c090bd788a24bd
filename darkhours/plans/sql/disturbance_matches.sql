-- Each pair of a disturbance and a county-day that it covers.
-- uses: gold_county_day_features
WITH covered AS (
    SELECT DISTINCT disturbance_id, began_at::DATE AS first_day,
           CASE WHEN restored_at >= began_at THEN restored_at ELSE began_at END::DATE AS last_day,
           upper(trim(unnest(affected_states), ' ')) AS state
    FROM disturbance_events
)
SELECT disturbance_id, d.*
FROM covered JOIN gold_county_day_features d USING (state)
WHERE event_date BETWEEN first_day AND last_day
