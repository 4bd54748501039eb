SELECT source_file, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, total_amount,
       concat_ws(',',
           CASE WHEN vendor_id IS NULL THEN 'no_vendor' END,
           CASE WHEN pickup_month IS DISTINCT FROM file_month THEN 'outside_month' END,
           CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL
                  OR dropoff_datetime <= pickup_datetime
                  OR dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR THEN 'bad_duration' END,
           CASE WHEN trip_distance IS NULL OR trip_distance <= 0 OR trip_distance > 200
                THEN 'bad_distance' END,
           CASE WHEN ifnull(fare_amount, -1) < 0 OR ifnull(total_amount, -1) < 0
                THEN 'bad_amount' END,
           CASE WHEN origin.locationid IS NULL OR destination.locationid IS NULL
                THEN 'unknown_zone' END) AS reasons
FROM first_rows
LEFT JOIN zone_lookup origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup destination ON destination.locationid = dropoff_location_id
WHERE reasons <> ''
