-- uses: gold_county_day_features
WITH spellings AS (
    SELECT fips_code, state, county, sum(outage_observations)::BIGINT AS readings,
           count(*) AS observed_days, count(*) FILTER (that_day > 1) AS shared_days
    FROM gold_county_day_features
    JOIN (SELECT fips_code, event_date, count(*) AS that_day
          FROM gold_county_day_features GROUP BY ALL) USING (fips_code, event_date)
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY fips_code ORDER BY readings DESC, state, county) = 1
           AS is_main
FROM spellings
QUALIFY count(*) OVER (PARTITION BY fips_code) > 1
