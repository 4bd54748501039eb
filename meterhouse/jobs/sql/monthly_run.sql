SELECT * EXCLUDE (basis)
FROM monthly_summaries
WHERE basis = 'first' AND report_month <= DATE '2025-07-01'
