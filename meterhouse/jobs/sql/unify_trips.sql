SELECT * EXCLUDE (issue, source_file, file_month, congestion_surcharge, cbd_congestion_fee)
FROM issued_staged
WHERE issue = 'first'
