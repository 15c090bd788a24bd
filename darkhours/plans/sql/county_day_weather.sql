-- uses: gold_county_day_features, daily_weather
SELECT event_date, fips_code, state, county, max_customers_out, major_outage,
       coalesce(stations, 0) AS stations, temp_max_c, temp_min_c, precip_mm, wind_gust_ms
FROM gold_county_day_features LEFT JOIN daily_weather USING (fips_code, event_date)
