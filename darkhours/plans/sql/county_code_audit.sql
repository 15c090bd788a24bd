-- uses: clean_readings
WITH codes AS (
    SELECT r.fips_code, c.fips_code IS NOT NULL AS known,
           CASE WHEN c.customers_served > 0 THEN c.customers_served END AS served,
           count(DISTINCT event_date) AS observed_days,
           count(DISTINCT event_date)
               FILTER (c.customers_served > 0 AND customers_out > c.customers_served)
               AS days_over_capacity,
           max(customers_out) AS worst_observed_outage
    FROM clean_readings r LEFT JOIN counties c ON r.fips_code = c.fips_code
    WHERE r.fips_code IS NOT NULL
    GROUP BY ALL
)
SELECT codes.fips_code,
       CASE WHEN known THEN 'over_capacity'
            WHEN padded.fips_code IS NOT NULL THEN 'lost_leading_zero'
            ELSE 'unknown' END AS problem,
       CASE WHEN NOT known THEN padded.fips_code END AS suggested_code,
       served AS customers_served, observed_days, days_over_capacity, worst_observed_outage
FROM codes LEFT JOIN counties padded ON padded.fips_code = '0' || codes.fips_code
WHERE NOT known OR days_over_capacity > 0
