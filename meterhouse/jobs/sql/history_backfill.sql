SELECT taxi_type, file_month, raw_rows, landed_rows, staged_rows,
       ifnull(fact_rows, 0) AS fact_rows, ifnull(summary_trips, 0) AS summary_trips
FROM (
    SELECT taxi_type, file_month, count(*) AS raw_rows,
           count(*) FILTER (pickup_month = file_month) AS landed_rows,
           count(vendor_id) FILTER (pickup_month = file_month) AS staged_rows
    FROM first_rows GROUP BY ALL
)
LEFT JOIN (
    SELECT taxi_type, file_month, count(*) AS fact_rows,
           count(*) FILTER (payment_type NOT IN (4, 6)) AS summary_trips
    FROM trips GROUP BY ALL
) USING (taxi_type, file_month)
