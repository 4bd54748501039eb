SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_location_id, pickup_borough,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_pickups,
       count(*) FILTER (taxi_type = 'green') AS green_pickups
FROM trips
WHERE pickup_location_id IS NOT NULL
GROUP BY ALL
