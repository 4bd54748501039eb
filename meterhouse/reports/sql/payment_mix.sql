SELECT pickup_month AS report_month, taxi_type, vendor_id, payment_type, payment_type_description,
       count(*) AS trips, round(ifnull(sum(total_amount), 0), 2) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, taxi_type, vendor_id) AS trip_share
FROM trips
GROUP BY pickup_month, taxi_type, vendor_id, payment_type, payment_type_description
