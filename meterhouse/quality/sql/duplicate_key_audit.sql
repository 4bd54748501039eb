SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, kept_dropoff,
       count(*) AS row_count, count(DISTINCT whole_row) AS version_count,
       CASE WHEN version_count = 1 THEN 'identical'
            WHEN count(DISTINCT whole_row)
                 FILTER (dropoff_datetime IS NOT DISTINCT FROM kept_dropoff) > 1 THEN 'tied'
            ELSE 'decided' END AS kind,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM (
    SELECT *, records AS whole_row, first(dropoff_datetime) OVER (
        PARTITION BY taxi_type, vendor_id, pickup_datetime, pickup_location_id
        ORDER BY dropoff_datetime NULLS FIRST) AS kept_dropoff
    FROM records
    WHERE vendor_id IS NOT NULL
)
GROUP BY taxi_type, vendor_id, pickup_datetime, pickup_location_id, kept_dropoff
HAVING count(*) > 1
