WITH target AS (
    FROM issued_versions WHERE issue = 'first' AND pickup_month = DATE '2025-07-01'
)
SELECT 'stage_yellow_month' AS model, 'view' AS kind, count(*) AS row_count,
       sum(total_amount) AS amount
FROM target WHERE taxi_type = 'yellow'
UNION ALL
SELECT 'stage_green_month', 'view', count(*), sum(total_amount) FROM target WHERE taxi_type = 'green'
UNION ALL
SELECT 'unify_trips', 'view', count(*), sum(total_amount) FROM target
UNION ALL
SELECT 'keyed_trips', 'view', count(*), sum(total_amount) FROM target WHERE version_number = 1
UNION ALL
SELECT 'zone_dimension', 'view', count(*), NULL FROM zone_lookup
UNION ALL
SELECT 'airport_summary', 'view', count(DISTINCT (pickup_month, dropoff_zone)), sum(total_amount)
FROM trips WHERE airport_fee > 0
UNION ALL
SELECT 'trip_fact_build', 'table', count(*), sum(total_amount) FROM trips
UNION ALL
SELECT 'monthly_summary', 'table', count(*), sum(total_monthly_revenue)
FROM monthly_summaries WHERE basis = 'first'
UNION ALL
SELECT 'borough_summary', 'table', count(*), sum(total_airport_revenue)
FROM borough_summaries WHERE basis = 'first'
