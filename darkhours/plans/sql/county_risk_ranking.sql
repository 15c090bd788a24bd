-- uses: gold_county_rankings
SELECT state, fips_code, county, avg_risk_probability, worst_observed_outage,
       CASE WHEN risk IS NOT NULL THEN rank() OVER (ORDER BY risk DESC NULLS LAST) END AS risk_rank,
       CASE WHEN risk IS NOT NULL
            THEN rank() OVER (PARTITION BY state ORDER BY risk DESC NULLS LAST)
       END AS state_risk_rank,
       CASE WHEN worst_observed_outage IS NOT NULL
            THEN rank() OVER (ORDER BY worst_observed_outage DESC NULLS LAST)
       END AS severity_rank
FROM (SELECT *, round(avg_risk_probability, 9) AS risk FROM gold_county_rankings)
