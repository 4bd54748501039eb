SELECT pickup_month, dropoff_zone, count(*) AS airport_trips,
       sum(total_amount) AS airport_total_amount, sum(fare_amount) AS airport_net_fare,
       avg(creditcard_tip_amount) AS avg_tips, avg(trip_distance) AS avg_distance
FROM trips
WHERE airport_fee > 0
GROUP BY ALL
