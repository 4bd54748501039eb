SELECT * EXCLUDE (issue, source_file, file_month, cbd_congestion_fee, ehail_fee, trip_type)
FROM issued_staged
WHERE issue = 'first' AND taxi_type = 'yellow' AND file_month = DATE '2025-07-01'
