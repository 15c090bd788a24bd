-- uses: gold_risk_scores
WITH backwards AS (
    SELECT *, row_number() OVER newest_first AS age,
           min(high_risk_flag) OVER newest_first AS flagged_since,
           max(event_date) OVER () AS newest
    FROM gold_risk_scores
    WHERE risk_probability IS NOT NULL
    WINDOW newest_first AS (PARTITION BY fips_code ORDER BY event_date DESC, state DESC, county DESC)
)
SELECT fips_code, event_date, state, county, risk_probability, high_risk_flag,
       sum(flagged_since) OVER (PARTITION BY fips_code)::BIGINT AS flagged_streak,
       (newest - event_date)::INT AS days_stale
FROM backwards
QUALIFY age = 1
