SELECT t.taxi_type, t.vendor_id, t.pickup_datetime, t.pickup_location_id, t.dropoff_datetime,
       t.dropoff_location_id,
       CASE WHEN later.pickup_datetime <= t.dropoff_datetime + INTERVAL 2 HOUR
            THEN later.pickup_datetime END AS next_pickup,
       (epoch_us(next_pickup) - epoch_us(t.dropoff_datetime)) // 1000000 AS wait_seconds
FROM trips t
ASOF LEFT JOIN trips later ON later.taxi_type = t.taxi_type
                          AND later.pickup_location_id = t.dropoff_location_id
                          AND t.dropoff_datetime < later.pickup_datetime
WHERE t.dropoff_datetime IS NOT NULL AND t.dropoff_location_id IS NOT NULL
