-- uses: severe_weather_indicators
SELECT indicator,
       count(major_outage) FILTER (flag = 1) AS severe_days,
       count(major_outage) FILTER (flag = 0) AS other_days,
       avg(major_outage) FILTER (flag = 1) AS severe_major_rate,
       avg(major_outage) FILTER (flag = 0) AS other_major_rate,
       severe_major_rate / nullif(other_major_rate, 0) AS risk_ratio
FROM unnest(['high_wind', 'heavy_precip', 'extreme_heat', 'extreme_cold', 'any_severe'])
    AS listed(indicator)
LEFT JOIN (
    UNPIVOT severe_weather_indicators
    ON high_wind, heavy_precip, extreme_heat, extreme_cold, any_severe
    INTO NAME indicator VALUE flag
) USING (indicator)
GROUP BY indicator
