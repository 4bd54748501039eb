SELECT * EXCLUDE (durations), list_avg(durations) AS avg_seconds,
       durations[(trips + 1) // 2] AS median_seconds,
       durations[(9 * trips + 9) // 10] AS p90_seconds
FROM (
    SELECT pickup_location_id, dropoff_location_id,
           (hour(pickup_datetime) // 6 * 6)::INT AS day_block, count(*) AS trips,
           list_sort(list(microseconds // 1000000)) AS durations
    FROM trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
      AND microseconds // 1000000 BETWEEN 60 AND 10800
    GROUP BY ALL
)
WHERE trips >= 5
