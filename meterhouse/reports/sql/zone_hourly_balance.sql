SELECT *, (sum(arrivals - departures) OVER (
              PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
              AS running_balance
FROM (
    SELECT location_id, date_trunc('hour', instant) AS hour_start,
           count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM (SELECT pickup_location_id, pickup_datetime, false FROM trips
          UNION ALL
          SELECT dropoff_location_id, dropoff_datetime, true FROM trips
         ) ends(location_id, instant, arrives)
    WHERE location_id IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
