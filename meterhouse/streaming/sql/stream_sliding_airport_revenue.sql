SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pickup_location_id,
       count(*) AS row_count, round(ifnull(sum(total_amount), 0), 2) AS revenue,
       round(sum(airport_fee), 2) AS fees
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime)
                    - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM records WHERE airport_fee > 0)
GROUP BY ALL
