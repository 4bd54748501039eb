SELECT * EXCLUDE (basis, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone)
FROM facts
WHERE basis = 'first'
