-- A value is above a percentile if at least as many values as its position lie below it.
-- uses: gold_county_day_features, daily_weather
WITH flagged AS (
    SELECT fips_code, event_date,
           CASE WHEN wind_gust_ms IS NOT NULL THEN
               rank() OVER (PARTITION BY fips_code ORDER BY wind_gust_ms)
                   > (95 * count(wind_gust_ms) OVER code + 99) // 100 END::INT AS high_wind,
           CASE WHEN precip_mm IS NOT NULL THEN
               rank() OVER (PARTITION BY fips_code ORDER BY precip_mm)
                   > (95 * count(precip_mm) OVER code + 99) // 100 END::INT AS heavy_precip,
           CASE WHEN temp_max_c IS NOT NULL THEN
               rank() OVER (PARTITION BY fips_code ORDER BY temp_max_c)
                   > (95 * count(temp_max_c) OVER code + 99) // 100 END::INT AS extreme_heat,
           CASE WHEN temp_min_c IS NOT NULL THEN
               count(temp_min_c) OVER (PARTITION BY fips_code ORDER BY temp_min_c)
                   < (5 * count(temp_min_c) OVER code + 99) // 100 END::INT AS extreme_cold
    FROM daily_weather
    WINDOW code AS (PARTITION BY fips_code)
)
SELECT event_date, fips_code, state, county, major_outage,
       high_wind, heavy_precip, extreme_heat, extreme_cold,
       greatest(high_wind, heavy_precip, extreme_heat, extreme_cold) AS any_severe
FROM gold_county_day_features LEFT JOIN flagged USING (fips_code, event_date)
