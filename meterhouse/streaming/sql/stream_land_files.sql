SELECT taxi_type, year(file_month)::INT AS year, month(file_month)::INT AS month,
       count(*) AS landed_rows, round(ifnull(sum(total_amount), 0), 2) AS total_amount,
       max(pickup_datetime) AS last_pickup
FROM records
GROUP BY ALL
