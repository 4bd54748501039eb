WITH compared AS (
    SELECT issue, taxi_type, vendor_id, pickup_datetime, pickup_location_id, total_amount,
           [dropoff_datetime::VARCHAR, store_and_fwd_flag] || [(number + 0)::VARCHAR FOR number IN [
               rate_code_id, dropoff_location_id, passenger_count, trip_distance, fare_amount,
               surcharge_amount, mta_tax, creditcard_tip_amount, tolls_amount, ehail_fee,
               improvement_surcharge, total_amount, payment_type, trip_type, airport_fee,
               congestion_surcharge, cbd_congestion_fee]] AS cells
    FROM issued_versions
    SEMI JOIN replaced_months USING (taxi_type, pickup_month)
    WHERE version_number = 1
), pairs AS (
    SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id,
           any_value(cells) FILTER (issue = 'first') AS old_cells,
           any_value(cells) FILTER (issue = 'reissue') AS new_cells,
           any_value(total_amount) FILTER (issue = 'first') AS old_total,
           any_value(total_amount) FILTER (issue = 'reissue') AS new_total,
           [if(taxi_type = 'yellow', 'tpep', 'lpep') || '_dropoff_datetime', 'store_and_fwd_flag',
            'ratecodeid', 'dolocationid', 'passenger_count', 'trip_distance', 'fare_amount',
            'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge',
            'total_amount', 'payment_type', 'trip_type', 'airport_fee', 'congestion_surcharge',
            'cbd_congestion_fee'] AS labels
    FROM compared
    GROUP BY ALL
)
SELECT * EXCLUDE (old_cells, new_cells, labels),
       CASE WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN array_to_string(
           [labels[i] FOR i IN generate_series(1, len(labels))
            IF old_cells[i] IS DISTINCT FROM new_cells[i]], ',') END AS changed_columns
FROM pairs
WHERE old_cells IS DISTINCT FROM new_cells
