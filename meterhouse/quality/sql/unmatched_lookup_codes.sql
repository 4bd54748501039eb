SELECT taxi_type, column_name, code, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, 'pickup_location_id' AS column_name, pickup_location_id AS code
    FROM trips ANTI JOIN zone_lookup ON locationid = pickup_location_id
    UNION ALL
    SELECT *, 'dropoff_location_id', dropoff_location_id
    FROM trips ANTI JOIN zone_lookup ON locationid = dropoff_location_id
    UNION ALL
    SELECT *, 'payment_type', payment_type
    FROM trips ANTI JOIN payment_lookup USING (payment_type)
)
GROUP BY ALL
