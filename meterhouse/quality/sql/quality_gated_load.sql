WITH failures AS (
    SELECT taxi_type, file_month, count(*) AS tested_trips,
           count(*) FILTER (payment_type NOT IN (4, 6)) AS reportable,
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
    FROM trips
    GROUP BY ALL
), verdicts AS (
    SELECT taxi_type, file_month, tested_trips, reportable,
           string_agg(test_name, ',' ORDER BY test_name) FILTER (100 * failed > tested_trips)
               AS blocking_tests
    FROM failures
    UNPIVOT (failed FOR test_name IN (
        COLUMNS(* EXCLUDE (taxi_type, file_month, tested_trips, reportable))))
    GROUP BY ALL
)
SELECT taxi_type, file_month, ifnull(verdicts.tested_trips, 0) AS tested_trips, blocking_tests,
       blocking_tests IS NULL AS published,
       if(published, ifnull(verdicts.tested_trips, 0), 0) AS fact_rows,
       if(published, ifnull(reportable, 0), 0) AS summary_trips
FROM file_sizes LEFT JOIN verdicts USING (taxi_type, file_month)
