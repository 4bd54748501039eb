WITH flows AS (
    SELECT pickup_month AS report_month, pickup_borough, dropoff_borough, count(*) AS trips,
           avg(trip_distance) AS avg_distance
    FROM trips
    GROUP BY ALL
)
SELECT f.*,
       f.trips / sum(f.trips) OVER (PARTITION BY f.report_month, f.pickup_borough) AS origin_share,
       ifnull(back.trips, 0) AS reverse_trips
FROM flows f
LEFT JOIN flows back ON back.report_month = f.report_month
                    AND back.pickup_borough IS NOT DISTINCT FROM f.dropoff_borough
                    AND back.dropoff_borough IS NOT DISTINCT FROM f.pickup_borough
