WITH shares AS (
    SELECT taxi_type, pickup_month, count(*) AS row_count, unnest(range(8)) AS bucket,
           (1 + unnest([count(*) FILTER (trip_distance IS NULL),
                        count(*) FILTER (trip_distance <= 0),
                        count(*) FILTER (trip_distance > 0 AND trip_distance <= 1),
                        count(*) FILTER (trip_distance > 1 AND trip_distance <= 2),
                        count(*) FILTER (trip_distance > 2 AND trip_distance <= 5),
                        count(*) FILTER (trip_distance > 5 AND trip_distance <= 10),
                        count(*) FILTER (trip_distance > 10 AND trip_distance <= 20),
                        count(*) FILTER (trip_distance > 20)])) / (count(*) + 8) AS share
    FROM records
    GROUP BY taxi_type, pickup_month
)
SELECT p.taxi_type, p.pickup_month, p.row_count,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p
LEFT JOIN shares q ON q.taxi_type = p.taxi_type AND q.bucket = p.bucket
                  AND q.pickup_month = p.pickup_month - INTERVAL 1 MONTH
GROUP BY ALL
