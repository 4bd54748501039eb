WITH marked AS (
    SELECT pickup_location_id, pickup_datetime,
           pickup_datetime > INTERVAL 10 MINUTE + lag(pickup_datetime)
               OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS starts_anew
    FROM records
    WHERE pickup_location_id IS NOT NULL
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (starts_anew)
                    OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
      FROM marked)
GROUP BY pickup_location_id, spell
