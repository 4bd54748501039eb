SELECT if(pickup_datetime::DATE >= first_day, 'after', 'before') AS period,
       pickup_service_zone AS service_zone, count(*) AS trips,
       count(*) FILTER (cbd_congestion_fee > 0) AS charged_trips,
       ifnull(sum(cbd_congestion_fee) FILTER (cbd_congestion_fee > 0), 0) AS fee_income,
       sum(trip_distance) FILTER (timed) / sum(microseconds / 3.6e9) FILTER (timed)
           AS miles_per_hour
FROM (SELECT *, min(pickup_datetime::DATE) FILTER (cbd_congestion_fee > 0) OVER () AS first_day,
             microseconds / 6e7 BETWEEN 1 AND 180
                 AND trip_distance > 0 AND trip_distance <= 100 AS timed
      FROM trips)
GROUP BY ALL
