SELECT *, (row_number() OVER (PARTITION BY report_month, taxi_type
                              ORDER BY trips DESC, pickup_location_id, dropoff_location_id))::INT
              AS route_rank
FROM (
    SELECT pickup_month AS report_month, taxi_type, pickup_location_id, dropoff_location_id,
           pickup_zone, dropoff_zone, count(*) AS trips
    FROM trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY route_rank <= 10
