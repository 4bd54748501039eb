SELECT pickup_location_id, pickup_month AS report_month, count(*) AS gaps,
       avg(gap) AS avg_gap_seconds, max(gap) AS max_gap_seconds,
       count(*) FILTER (gap > 1800) AS long_gaps
FROM (SELECT *, (epoch_us(pickup_datetime) - lag(epoch_us(pickup_datetime))
                 OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime)) // 1000000 AS gap
      FROM trips WHERE pickup_location_id IS NOT NULL)
WHERE gap IS NOT NULL
GROUP BY ALL
