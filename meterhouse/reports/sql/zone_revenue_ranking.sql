SELECT *, (rank() OVER best_first)::INT AS revenue_rank,
       sum(revenue) OVER best_first
           / nullif(round(sum(revenue) OVER (PARTITION BY report_month), 2), 0) AS cumulative_share
FROM (
    SELECT pickup_month AS report_month, pickup_location_id, pickup_zone, count(*) AS trips,
           round(ifnull(sum(total_amount), 0), 2) AS revenue
    FROM reportable_trips
    WHERE pickup_location_id IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY report_month ORDER BY revenue DESC)
