-- Run 0 is the history. After each run, a key shows the row that was computed for it last.
WITH runs(run_no, run_month) AS (
    VALUES (0, NULL), (1, DATE '2025-03-01'), (2, DATE '2025-07-01'), (3, DATE '2025-05-01'),
           (4, DATE '2025-07-01')
), loaded AS (
    SELECT *, CASE WHEN issue = 'reissue' AND file_month = DATE '2025-05-01' THEN 3
                   WHEN issue = 'reissue' AND file_month = DATE '2025-07-01' THEN 4
                   WHEN issue = 'reissue' THEN NULL
                   WHEN file_month = DATE '2025-03-01' THEN 1
                   WHEN file_month = DATE '2025-07-01' THEN 2
                   WHEN file_month < DATE '2025-07-01' THEN 0 END AS loaded_in
    FROM issued_trips
), reportable AS (
    FROM loaded JOIN runs ON loaded_in <= run_no
    QUALIFY loaded_in = max(loaded_in) OVER (PARTITION BY run_no, trip_id)
        AND payment_type NOT IN (4, 6)
), computed AS (
    SELECT run_no AS computed_in, 'monthly' AS summary_name, pickup_month AS report_month,
           taxi_type, NULL::VARCHAR AS pickup_borough, NULL::VARCHAR AS trip_category,
           count(*) AS trips, sum(total_amount) / count(*) AS avg_total
    FROM reportable
    WHERE run_no = 0 OR month(pickup_month) = month(run_month)
    GROUP BY ALL
    UNION ALL
    SELECT run_no, 'borough', pickup_month, NULL, pickup_borough,
           if(airport_fee > 0, 'Airport', 'City'), count(*), avg(total_amount)
    FROM reportable AS own
    WHERE EXISTS (FROM reportable WHERE run_no = 0)
      AND (run_no = 0 OR pickup_month >= (
          SELECT max(pickup_month) FROM reportable AS earlier WHERE earlier.run_no < own.run_no))
    GROUP BY ALL
)
SELECT run_no, computed.* EXCLUDE (computed_in)
FROM computed JOIN runs ON computed_in <= run_no AND run_no > 0
QUALIFY computed_in = max(computed_in) OVER (
    PARTITION BY run_no, summary_name, report_month, taxi_type, pickup_borough, trip_category)
