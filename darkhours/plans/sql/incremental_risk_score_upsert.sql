-- uses: gold_risk_scores, gold_risk_scores_disabled of earlier_readings
WITH editions AS (
    SELECT event_date, fips_code, state, county,
           COLUMNS(* EXCLUDE (event_date, fips_code, state, county, major_outage,
                              risk_probability, high_risk_flag, model_uri))::DOUBLE
    FROM (FROM gold_risk_scores UNION ALL FROM gold_risk_scores_disabled_of_earlier_readings)
),
compared AS (
    SELECT event_date, fips_code, state, county, feature, count(*) = 1 AS is_new,
           count(amount) = 1 OR max(amount) - min(amount)
               > CASE WHEN feature LIKE '%avg%' THEN 1e-9 * max(amount) ELSE 0 END AS differs
    FROM editions UNPIVOT INCLUDE NULLS
        (amount FOR feature IN (COLUMNS(* EXCLUDE (event_date, fips_code, state, county))))
    GROUP BY event_date, fips_code, state, county, feature
)
SELECT event_date, fips_code, state, county, risk_probability, high_risk_flag,
       CASE WHEN bool_or(is_new) THEN 'inserted'
            WHEN bool_or(differs) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM gold_risk_scores JOIN compared USING (event_date, fips_code, state, county)
GROUP BY ALL
