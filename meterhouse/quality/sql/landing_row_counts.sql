SELECT source_file, issue, taxi_type, file_month, count(*) AS raw_rows,
       count(*) - count(pickup_datetime) AS null_pickup_rows,
       count(*) FILTER (pickup_datetime < file_month) AS earlier_rows,
       count(*) FILTER (pickup_datetime >= file_month + INTERVAL 1 MONTH) AS later_rows,
       raw_rows - null_pickup_rows - earlier_rows - later_rows AS landed_rows,
       landed_rows > 0 AS would_write
FROM issued_rows
GROUP BY source_file, issue, taxi_type, file_month
