WITH days AS (
    SELECT taxi_type, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           round(ifnull(sum(total_amount), 0), 2) AS revenue
    FROM reportable_trips
    GROUP BY ALL
), calendar AS (
    SELECT taxi_type,
           unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM days
    GROUP BY taxi_type
)
SELECT *, avg(trips) OVER (by_date ROWS 6 PRECEDING) AS avg_trips_7d,
       lag(trips, 7) OVER by_date AS trips_week_before
FROM (SELECT taxi_type, pickup_date, ifnull(trips, 0) AS trips, ifnull(revenue, 0) AS revenue
      FROM calendar LEFT JOIN days USING (taxi_type, pickup_date))
WINDOW by_date AS (PARTITION BY taxi_type ORDER BY pickup_date)
