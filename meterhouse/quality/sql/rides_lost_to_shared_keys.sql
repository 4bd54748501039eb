WITH ranked_rides AS (
    SELECT pickup_month, taxi_type, min(total_amount) AS amount,
           row_number() OVER (PARTITION BY taxi_type, vendor_id, pickup_datetime, pickup_location_id
                              ORDER BY min(total_amount) DESC) AS place
    FROM records
    WHERE vendor_id IS NOT NULL AND total_amount > 0
      AND dropoff_location_id IS NOT NULL AND trip_distance IS NOT NULL
    GROUP BY pickup_month, taxi_type, vendor_id, pickup_datetime, pickup_location_id,
             dropoff_location_id, trip_distance
)
SELECT pickup_month, taxi_type, count(*) AS rides, count(*) FILTER (place = 2) AS shared_keys,
       count(*) FILTER (place > 1) AS lost_rides,
       round(sum(if(place > 1, amount, 0)), 2) AS lost_amount, lost_rides / rides AS lost_share
FROM ranked_rides
GROUP BY pickup_month, taxi_type
