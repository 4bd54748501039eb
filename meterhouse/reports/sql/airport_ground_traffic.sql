SELECT pickup_month AS report_month, airport_id, zone AS airport_zone, direction, other_borough,
       count(*) AS trips, count(*) FILTER (airport_fee > 0) AS fee_trips,
       sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare
FROM (SELECT *, 'from' AS direction, pickup_location_id AS airport_id,
             dropoff_borough AS other_borough
      FROM trips
      UNION ALL
      SELECT *, 'to', dropoff_location_id, pickup_borough FROM trips)
JOIN zone_lookup ON locationid = airport_id
WHERE service_zone IN ('Airfield', 'Airports', 'EWR')
GROUP BY ALL
