SELECT * EXCLUDE (issue, source_file, file_month, pickup_month, ehail_fee, trip_type),
       year(file_month)::INT AS year, month(file_month)::INT AS month
FROM records
WHERE taxi_type = 'yellow'
