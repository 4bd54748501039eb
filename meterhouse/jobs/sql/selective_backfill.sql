WITH stored_trips AS (
    FROM issued_trips
    WHERE issue = 'first' OR source_file = 'yellow_tripdata_2025-05.parquet'
    QUALIFY issue = max(issue) OVER (PARTITION BY trip_id)
), landed AS (
    SELECT taxi_type, pickup_month, count(*) AS landed_rows
    FROM issued_records
    WHERE issue = 'first' OR source_file = 'yellow_tripdata_2025-05.parquet'
    GROUP BY taxi_type, pickup_month, issue
    QUALIFY issue = max(issue) OVER (PARTITION BY taxi_type, pickup_month)
), summary AS (
    SELECT taxi_type, report_month AS pickup_month, total_trips, total_monthly_revenue
    FROM monthly_summaries
    WHERE basis = 'first'
       OR basis = 'upserted' AND taxi_type = 'yellow' AND report_month = DATE '2025-05-01'
    QUALIFY basis = max(basis) OVER (PARTITION BY taxi_type, report_month)
)
SELECT taxi_type, pickup_month, landed_rows, fact_rows, total_trips, total_monthly_revenue
FROM (SELECT taxi_type, pickup_month, count(*) AS fact_rows FROM stored_trips GROUP BY ALL)
JOIN landed USING (taxi_type, pickup_month)
LEFT JOIN summary USING (taxi_type, pickup_month)
