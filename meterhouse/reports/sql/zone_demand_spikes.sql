WITH days AS (
    SELECT pickup_location_id, pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM trips
    GROUP BY ALL
)
SELECT *, (trips - baseline) / sqrt(baseline + 1) AS score
FROM (
    SELECT *, (SELECT ifnull(sum(past.trips), 0) / 4 FROM days past
               WHERE past.pickup_location_id = days.pickup_location_id
                 AND days.pickup_date - past.pickup_date IN (7, 14, 21, 28)) AS baseline
    FROM days
    WHERE pickup_location_id IS NOT NULL AND pickup_date >= (SELECT min(pickup_date) + 28 FROM days)
)
WHERE score >= 3
