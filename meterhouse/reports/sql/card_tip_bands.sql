SELECT pickup_borough, least(20 * tip // fare * 5, 50)::INT AS band_start, count(*) AS trips,
       count(*) FILTER (tip = 0) AS untipped_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS trip_share
FROM (SELECT *, round(fare_amount * 100)::BIGINT AS fare,
             round(creditcard_tip_amount * 100)::BIGINT AS tip
      FROM trips)
WHERE payment_type = 1 AND fare > 0 AND tip >= 0
GROUP BY pickup_borough, band_start
