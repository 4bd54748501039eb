WITH
-- Every row of the four raw tables, under the modelled names but with its raw values.
issued_rows AS NOT MATERIALIZED (
    SELECT * RENAME (vendorid AS vendor_id, pulocationid AS pickup_location_id,
                     dolocationid AS dropoff_location_id, extra AS surcharge_amount,
                     tip_amount AS creditcard_tip_amount),
           split_part(source_file, '_', 1) AS taxi_type,
           (regexp_extract(source_file, '\d{4}-\d{2}') || '-01')::DATE AS file_month,
           date_trunc('month', pickup_datetime)::DATE AS pickup_month
    FROM (
        SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime,
                         tpep_dropoff_datetime AS dropoff_datetime)
        FROM (SELECT 'first' AS issue, * FROM yellow_trips
              UNION ALL BY NAME SELECT 'reissue' AS issue, * FROM yellow_reissues)
        UNION ALL BY NAME
        SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime,
                         lpep_dropoff_datetime AS dropoff_datetime)
        FROM (SELECT 'first' AS issue, * FROM green_trips
              UNION ALL BY NAME SELECT 'reissue' AS issue, * FROM green_reissues)
    )
),
first_rows AS NOT MATERIALIZED (FROM issued_rows WHERE issue = 'first'),

-- Records are rows picked up in their file's month.
issued_records AS NOT MATERIALIZED (FROM issued_rows WHERE pickup_month = file_month),
records AS NOT MATERIALIZED (FROM issued_records WHERE issue = 'first'),
replaced_months AS (
    SELECT DISTINCT taxi_type, pickup_month FROM issued_records WHERE issue = 'reissue'
),

issued_staged AS NOT MATERIALIZED (
    SELECT * EXCLUDE (ratecodeid) REPLACE (
               round(passenger_count)::BIGINT AS passenger_count,
               round(payment_type)::BIGINT AS payment_type,
               if(taxi_type = 'yellow', 1, round(trip_type))::BIGINT AS trip_type,
               if(taxi_type = 'yellow', 0, ehail_fee)::DOUBLE AS ehail_fee,
               if(taxi_type = 'green', 0, airport_fee)::DOUBLE AS airport_fee),
           round(ratecodeid)::BIGINT AS rate_code_id
    FROM issued_records
    WHERE vendor_id IS NOT NULL
),

-- Staged records numbered within their issue and trip key; number 1 is the trip.
issued_versions AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY issue, taxi_type, vendor_id, pickup_datetime, pickup_location_id
        ORDER BY dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                 rate_code_id NULLS FIRST, dropoff_location_id NULLS FIRST,
                 passenger_count NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST,
                 surcharge_amount NULLS FIRST, mta_tax NULLS FIRST,
                 creditcard_tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
                 ehail_fee NULLS FIRST, improvement_surcharge NULLS FIRST,
                 total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
                 airport_fee NULLS FIRST, congestion_surcharge NULLS FIRST,
                 cbd_congestion_fee NULLS FIRST) AS version_number
    FROM issued_staged
),

issued_trips AS NOT MATERIALIZED (
    SELECT v.* REPLACE (ifnull(v.payment_type, 5) AS payment_type),
           md5(concat_ws('-', vendor_id, pickup_datetime,
                         ifnull(pickup_location_id::VARCHAR, '<null>'), taxi_type)) AS trip_id,
           ifnull(payment_lookup.description, 'Unknown') AS payment_type_description,
           origin.borough AS pickup_borough, origin.zone AS pickup_zone,
           origin.service_zone AS pickup_service_zone,
           destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
           epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS microseconds
    FROM issued_versions v
    LEFT JOIN payment_lookup ON payment_lookup.payment_type = ifnull(v.payment_type, 5)
    LEFT JOIN zone_lookup origin ON origin.locationid = pickup_location_id
    LEFT JOIN zone_lookup destination ON destination.locationid = dropoff_location_id
    WHERE version_number = 1
),
trips AS (FROM issued_trips WHERE issue = 'first'),
reportable_trips AS (FROM trips WHERE payment_type NOT IN (4, 6)),

-- The fact on three bases: first issues, reissues upserted, and rebuilt after relanding.
based_trips AS NOT MATERIALIZED (
    SELECT 'first' AS basis, * FROM issued_trips WHERE issue = 'first'
    UNION ALL
    SELECT 'upserted', * FROM issued_trips
    QUALIFY issue = max(issue) OVER (PARTITION BY trip_id)
    UNION ALL
    SELECT 'rebuilt', * FROM issued_trips t
    WHERE (issue = 'reissue') = EXISTS (
        FROM replaced_months r WHERE r.taxi_type = t.taxi_type AND r.pickup_month = t.pickup_month)
),
facts AS NOT MATERIALIZED (
    SELECT * EXCLUDE (issue, source_file, file_month, version_number, microseconds,
                      pickup_service_zone, congestion_surcharge, cbd_congestion_fee)
    FROM based_trips
),
monthly_summaries AS (
    SELECT basis, pickup_month AS report_month, taxi_type, count(*) AS total_trips,
           sum(total_amount) AS total_monthly_revenue,
           total_monthly_revenue / total_trips AS avg_revenue_per_trip,
           sum(fare_amount) AS net_fare, sum(tolls_amount) AS total_tolls_amount,
           sum(mta_tax) AS total_mta_tax, sum(airport_fee) AS total_airport_fee,
           avg(microseconds // 1000000) / 60 AS avg_trip_duration_minutes,
           avg(trip_distance) AS avg_trip_distance
    FROM based_trips
    WHERE payment_type NOT IN (4, 6)
    GROUP BY basis, pickup_month, taxi_type
),
borough_summaries AS (
    SELECT basis, pickup_month AS report_month, pickup_borough,
           if(airport, 'Airport', 'City') AS trip_category, count(*) AS pickup_count,
           avg(fare_amount) AS avg_fare_per_trip, avg(total_amount) AS avg_total_per_trip,
           avg(trip_distance) AS avg_distance, avg(microseconds // 60000000) AS avg_duration_min,
           avg(creditcard_tip_amount) FILTER (card) AS avg_credit_tip,
           sum(if(card, creditcard_tip_amount, 0)) / nullif(sum(if(card, fare_amount, 0)), 0)
               AS tip_rate,
           sum(if(airport, total_amount, 0)) AS total_airport_revenue,
           count(*) FILTER (airport) AS airport_pickup_count
    FROM (SELECT *, airport_fee > 0 AS airport, payment_type = 1 AS card FROM based_trips)
    WHERE payment_type NOT IN (4, 6)
    GROUP BY ALL
),

-- The valid lines of the CSV edition of the zone list.
zone_edition AS (
    SELECT fields[1]::BIGINT AS locationid, fields[2] AS borough, fields[3] AS zone,
           fields[4] AS service_zone
    FROM (
        SELECT line_no,
               [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
                   AS fields
        FROM zone_csv_lines
        WHERE regexp_full_match(csv_line, '(\d{1,18}|"\d{1,18}")(,("([^"]|"")*"|[^",]*)){3}')
    )
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1]::BIGINT)
),

-- Run requests with their verdict, and the accepted runs per file.
file_sizes AS (SELECT taxi_type, file_month, count(*) AS raw_rows FROM first_rows GROUP BY ALL),
judged_requests AS (
    SELECT request_id, target_month, chosen, sum(raw_rows)::BIGINT AS found_rows,
           CASE WHEN target_month IS NULL THEN 'no_month'
                WHEN len(chosen) = 0 THEN 'no_types'
                WHEN len([t FOR t IN chosen IF t IN ('green', 'yellow')]) < len(chosen)
                    THEN 'bad_type'
                WHEN count(raw_rows) < list_unique(chosen) THEN 'missing_file'
                ELSE 'accepted' END AS status
    FROM (SELECT request_id, date_trunc('month', logical_date)::DATE AS target_month,
                 ifnull(taxi_types, ['green', 'yellow']) AS chosen
          FROM run_requests)
    LEFT JOIN file_sizes ON file_month = target_month AND list_contains(chosen, taxi_type)
    GROUP BY request_id, target_month, chosen
),
file_runs AS (
    SELECT taxi_type, target_month AS file_month, count(*) AS runs,
           max(request_id) AS last_request_id
    FROM (SELECT *, unnest(list_distinct(chosen)) AS taxi_type
          FROM judged_requests WHERE status = 'accepted')
    GROUP BY ALL
)
