SELECT taxi_type, pickup_month, count(*) AS fact_rows, count(DISTINCT trip_id) AS distinct_trip_ids,
       sum(total_amount) AS total_amount,
       count(*) FILTER (payment_type NOT IN (4, 6)) AS summary_trips
FROM trips
GROUP BY ALL
