-- uses: training_frame
WITH cut AS (
    SELECT event_date
    FROM (SELECT DISTINCT event_date FROM training_frame)
    QUALIFY row_number() OVER (ORDER BY event_date) - 1 = count(*) OVER () * 4 // 5
)
SELECT event_date, fips_code, state, county, next_day_major_outage,
       CASE WHEN event_date < (FROM cut) THEN 'train' ELSE 'test' END AS side,
       (FROM cut) AS split_date
FROM training_frame
