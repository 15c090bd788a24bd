-- uses: training_frame, feature_values, feature_names
WITH pairs AS (
    SELECT feature, abs(t.amount - s.amount) AS gap,
           gap > 1e-9 * greatest(abs(t.amount), abs(s.amount)) AS differs
    FROM training_frame
    JOIN feature_values t USING (event_date, fips_code, state, county)
    JOIN feature_values s USING (event_date, fips_code, state, county, feature)
    WHERE t.purpose = 'training' AND s.purpose = 'scoring'
)
SELECT feature, count(gap) AS rows_compared, count(*) FILTER (differs) AS rows_differing,
       coalesce(max(gap) FILTER (differs), 0) AS max_difference
FROM feature_names LEFT JOIN pairs USING (feature)
GROUP BY feature
