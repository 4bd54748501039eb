WITH RECURSIVE legs AS MATERIALIZED (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination,
           list_sort(list(seconds))[(count(*) + 1) // 2] AS cost
    FROM (SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds
          FROM records)
    WHERE seconds BETWEEN 60 AND 10800 AND pickup_location_id <> dropoff_location_id
      AND pickup_location_id IN (SELECT locationid FROM zone_lookup)
      AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)
    GROUP BY ALL
    HAVING count(*) >= 3
), paths(pass, origin, destination, cost, leg_count) AS (
    SELECT 1, origin, destination, cost, 1 FROM legs
    UNION ALL
    -- Pass n holds the best paths of at most n legs; it goes on while one of them needs all n.
    SELECT pass + 1, origin, destination, min([cost, leg_count])[1], min([cost, leg_count])[2]::INT
    FROM (FROM paths
          UNION ALL
          SELECT pass, p.origin, l.destination, p.cost + l.cost, leg_count + 1
          FROM paths p JOIN legs l ON l.origin = p.destination AND l.destination <> p.origin
          WHERE leg_count = pass)
    WHERE EXISTS (FROM paths WHERE leg_count = pass)
    GROUP BY pass, origin, destination
)
SELECT origin AS from_location_id, destination AS to_location_id, p.cost AS best_seconds,
       leg_count AS legs, l.cost AS direct_seconds
FROM paths p LEFT JOIN legs l USING (origin, destination)
WHERE pass = (SELECT max(pass) FROM paths)
