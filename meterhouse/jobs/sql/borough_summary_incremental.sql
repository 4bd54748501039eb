WITH reported AS (
    FROM borough_summaries
    WHERE basis = 'first' AND report_month <= DATE '2025-05-01'
      AND report_month <> DATE '2025-03-01'
), refreshed AS (
    FROM borough_summaries
    WHERE basis = 'upserted' AND report_month >= (SELECT max(report_month) FROM reported)
)
SELECT * EXCLUDE (basis)
FROM (FROM reported UNION ALL FROM refreshed)
QUALIFY basis = max(basis) OVER (PARTITION BY report_month, pickup_borough, trip_category)
