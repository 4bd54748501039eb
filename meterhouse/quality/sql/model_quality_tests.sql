SELECT test_name, tested_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    SELECT count(*) AS tested_rows,
           count(*) FILTER (copies > 1) AS key_unique,
           count(*) - count(dropoff_datetime) AS dropoff_not_null,
           count(*) - count(total_amount) AS total_not_null,
           count(pickup_location_id)
               FILTER (pickup_location_id NOT IN (SELECT locationid FROM zone_lookup))
               AS pickup_zone_known,
           count(dropoff_location_id)
               FILTER (dropoff_location_id NOT IN (SELECT locationid FROM zone_lookup))
               AS dropoff_zone_known,
           count(*) FILTER (payment_type NOT IN (SELECT payment_type FROM payment_lookup))
               AS payment_known,
           count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS flag_accepted,
           count(*) FILTER (total_amount < 0) AS total_not_negative,
           count(*) FILTER (microseconds < 0) AS times_ordered
    FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies FROM trips)
)
UNPIVOT (failed_rows FOR test_name IN (COLUMNS(* EXCLUDE (tested_rows))))
