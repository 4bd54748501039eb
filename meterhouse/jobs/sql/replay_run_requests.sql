SELECT r.taxi_type, r.file_month AS target_month, runs, last_request_id,
       count(trip_id) AS fact_rows, sum(total_amount) AS total_amount
FROM file_runs r
LEFT JOIN facts f
    ON f.taxi_type = r.taxi_type AND f.pickup_month = r.file_month
   AND f.basis = if(runs > 1, 'upserted', 'first')
GROUP BY ALL
