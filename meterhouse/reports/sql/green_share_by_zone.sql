SELECT locationid AS location_id, borough, zone,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_pickups,
       count(*) FILTER (taxi_type = 'green') AS green_pickups,
       green_pickups / nullif(yellow_pickups + green_pickups, 0) AS green_share,
       count(DISTINCT pickup_datetime::DATE) AS served_days
FROM zone_lookup LEFT JOIN trips ON pickup_location_id = locationid
GROUP BY locationid, borough, zone
