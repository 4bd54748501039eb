SELECT 'ext_' || taxi_type || '_taxi' AS table_name,
       year(file_month)::INT AS year, month(file_month)::INT AS month, count(*) AS landed_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM records
GROUP BY ALL
