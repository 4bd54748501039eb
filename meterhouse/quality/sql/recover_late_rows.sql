SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, count(*) AS late_rows,
       min(source_file) AS first_file,
       min(date_diff('month', pickup_month, file_month))::INT AS months_late
FROM first_rows late
WHERE vendor_id IS NOT NULL AND pickup_month < file_month
  AND EXISTS (FROM file_sizes f
              WHERE f.taxi_type = late.taxi_type AND f.file_month = late.pickup_month)
  AND NOT EXISTS (FROM records r
                  WHERE r.taxi_type = late.taxi_type AND r.vendor_id = late.vendor_id
                    AND r.pickup_datetime = late.pickup_datetime
                    AND r.pickup_location_id IS NOT DISTINCT FROM late.pickup_location_id)
GROUP BY ALL
