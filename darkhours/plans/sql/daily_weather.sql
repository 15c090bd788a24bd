-- Per county and day: the stations, and the most extreme of their values.
SELECT fips_code, obs_date AS event_date, count(DISTINCT station_id) AS stations,
       max(temp_max_c) FILTER (temp_max_c NOT IN (-9999, 'NaN'::DOUBLE)) AS temp_max_c,
       min(temp_min_c) FILTER (temp_min_c NOT IN (-9999, 'NaN'::DOUBLE)) AS temp_min_c,
       max(precip_mm) FILTER (precip_mm NOT IN (-9999, 'NaN'::DOUBLE)) AS precip_mm,
       max(wind_gust_ms) FILTER (wind_gust_ms NOT IN (-9999, 'NaN'::DOUBLE)) AS wind_gust_ms
FROM weather_days
GROUP BY fips_code, obs_date
