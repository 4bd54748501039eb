SELECT * EXCLUDE (basis)
FROM facts
LEFT JOIN (SELECT trip_id, cbd_congestion_fee FROM trips WHERE pickup_month = DATE '2025-07-01')
    USING (trip_id)
WHERE basis = 'first' AND pickup_month <= DATE '2025-07-01'
