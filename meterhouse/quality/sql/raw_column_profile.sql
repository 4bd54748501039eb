-- Values are counted by their text, as doubles would merge large ids. Adding 0 drops a zero's sign.
WITH spelled AS (
    FROM (SELECT source_file, (COLUMNS(* EXCLUDE (source_file, store_and_fwd_flag,
                 tpep_pickup_datetime, tpep_dropoff_datetime)) + 0)::VARCHAR FROM yellow_trips)
    UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    FROM (SELECT source_file, (COLUMNS(* EXCLUDE (source_file, store_and_fwd_flag,
                 lpep_pickup_datetime, lpep_dropoff_datetime)) + 0)::VARCHAR FROM green_trips)
    UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT spelling) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, spelling::DOUBLE AS value FROM spelled)
GROUP BY ALL
