WITH rides AS (FROM trips WHERE microseconds > 0 AND microseconds <= 86400000000),
steps(taxi_type, instant, step) AS (
    SELECT taxi_type, pickup_datetime, 1 FROM rides
    UNION ALL SELECT taxi_type, dropoff_datetime, -1 FROM rides
    UNION ALL SELECT taxi_type, date_trunc('day', dropoff_datetime), 0 FROM rides
)
SELECT taxi_type, instant::DATE AS service_date, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM (SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY instant) AS under_way FROM steps)
WHERE under_way > 0
GROUP BY ALL
