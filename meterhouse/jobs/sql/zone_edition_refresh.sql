SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_location_id,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       t.pickup_borough IS DISTINCT FROM origin.borough
           OR t.dropoff_borough IS DISTINCT FROM destination.borough AS borough_changed
FROM trips t
LEFT JOIN zone_edition origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_edition destination ON destination.locationid = dropoff_location_id
WHERE borough_changed
   OR t.pickup_zone IS DISTINCT FROM origin.zone
   OR t.dropoff_zone IS DISTINCT FROM destination.zone
