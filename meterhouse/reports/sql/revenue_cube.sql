SELECT grouping(pickup_month, taxi_type, pickup_borough)::INT AS rollup_level,
       pickup_month AS report_month, taxi_type, pickup_borough, count(*) AS trips,
       round(ifnull(sum(total_amount), 0), 2) AS revenue,
       count(DISTINCT pickup_location_id || '>' || dropoff_location_id) AS routes
FROM reportable_trips
GROUP BY CUBE (pickup_month, taxi_type, pickup_borough)
HAVING count(*) > 0
