WITH RECURSIVE links AS MATERIALIZED (
    SELECT origin, first(destination ORDER BY flow DESC, destination) AS destination
    FROM (SELECT pickup_location_id AS origin, dropoff_location_id AS destination, count(*) AS flow
          FROM records GROUP BY ALL)
    WHERE origin <> destination AND origin IN (SELECT locationid FROM zone_lookup)
      AND destination IN (SELECT locationid FROM zone_lookup)
    GROUP BY origin
), connected(location_id, other) AS (
    SELECT locationid, locationid FROM zone_lookup
    UNION
    SELECT location_id, if(other = origin, destination, origin)
    FROM connected JOIN links ON other IN (origin, destination)
)
SELECT location_id, destination AS main_destination_id, min(other) AS catchment_id,
       count(*) AS catchment_size
FROM connected LEFT JOIN links ON origin = location_id
GROUP BY ALL
