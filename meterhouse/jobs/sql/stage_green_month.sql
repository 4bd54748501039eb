SELECT * EXCLUDE (issue, source_file, file_month, cbd_congestion_fee, airport_fee)
FROM issued_staged
WHERE issue = 'first' AND taxi_type = 'green' AND file_month = DATE '2025-07-01'
