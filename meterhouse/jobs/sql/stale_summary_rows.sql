WITH reported AS (
    FROM borough_summaries
    WHERE basis = 'first' AND report_month <= DATE '2025-05-01' AND report_month <> DATE '2025-03-01'
),
fresh AS (FROM borough_summaries WHERE basis = 'upserted'),
stored AS (
    FROM (FROM reported
          UNION ALL FROM fresh WHERE report_month >= (SELECT max(report_month) FROM reported))
    QUALIFY basis = max(basis) OVER (PARTITION BY report_month, pickup_borough, trip_category)
),
cells AS (
    SELECT report_month, pickup_borough, trip_category, measure,
           bool_or(side = 'stored') AS is_stored, bool_or(side = 'fresh') AS is_fresh,
           max(value) FILTER (side = 'stored') AS old, max(value) FILTER (side = 'fresh') AS new
    FROM (SELECT 'stored' AS side, * FROM stored UNION ALL SELECT 'fresh', * FROM fresh)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        COLUMNS(* EXCLUDE (side, basis, report_month, pickup_borough, trip_category))))
    GROUP BY ALL
)
SELECT report_month, pickup_borough, trip_category,
       CASE WHEN NOT is_stored THEN 'missing' WHEN NOT is_fresh THEN 'orphaned'
            ELSE 'outdated' END AS finding,
       string_agg(measure, ',' ORDER BY list_position(
           ['pickup_count', 'avg_fare_per_trip', 'avg_total_per_trip', 'avg_distance',
            'avg_duration_min', 'avg_credit_tip', 'tip_rate', 'total_airport_revenue',
            'airport_pickup_count'], measure)) FILTER (is_stored AND is_fresh) AS changed_measures
FROM cells
WHERE (old IS NULL) <> (new IS NULL) OR abs(old - new) > 1e-9 * greatest(abs(new), 1)
GROUP BY ALL
