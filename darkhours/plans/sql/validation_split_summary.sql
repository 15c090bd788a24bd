-- uses: time_holdout_split
WITH labels AS (
    SELECT next_day_major_outage AS label, count(*) AS size,
           (SELECT count(DISTINCT (side, next_day_major_outage)) = 4 FROM time_holdout_split)
               AS by_time,
           count(*) FILTER (side = 'test') AS latest, max(split_date) AS first_test_day
    FROM time_holdout_split
    GROUP BY next_day_major_outage
),
sides AS (
    SELECT *, unnest(['train', 'test']) AS side, unnest([size - held_out, held_out]) AS members
    FROM (SELECT *, CASE WHEN by_time THEN latest WHEN size = 1 THEN 0 ELSE (size + 4) // 5 END
                        AS held_out
          FROM labels)
)
SELECT side,
       CASE WHEN by_time THEN 'time_based_holdout' ELSE 'stratified_random_fallback' END
           AS validation_strategy,
       CASE WHEN by_time THEN first_test_day END AS split_date,
       coalesce(sum(members), 0)::BIGINT AS row_count,
       coalesce(sum(members * label), 0)::BIGINT AS positives,
       coalesce(sum(members * (1 - label)), 0)::BIGINT AS negatives
FROM unnest(['train', 'test']) AS listed(side) LEFT JOIN sides USING (side)
GROUP BY ALL
