WITH weekdays AS (
    SELECT isodow(day)::INT AS weekday, count(*) AS dates
    FROM (SELECT unnest(generate_series(min(pickup_datetime)::DATE, max(pickup_datetime)::DATE,
                                        INTERVAL 1 DAY)) AS day FROM trips)
    GROUP BY ALL
), hours AS (
    SELECT pickup_borough, isodow(pickup_datetime)::INT AS weekday,
           hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips
    FROM trips
    GROUP BY ALL
)
SELECT hours.*, trips / dates AS avg_trips,
       trips / sum(trips) OVER (PARTITION BY pickup_borough) AS week_share
FROM hours JOIN weekdays USING (weekday)
