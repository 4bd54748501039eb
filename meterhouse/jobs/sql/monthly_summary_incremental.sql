SELECT * EXCLUDE (basis)
FROM monthly_summaries
WHERE basis = 'first' AND report_month < DATE '2025-07-01'
   OR basis = 'upserted' AND month(report_month) = 7
QUALIFY basis = max(basis) OVER (PARTITION BY report_month, taxi_type)
