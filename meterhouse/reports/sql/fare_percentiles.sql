SELECT * EXCLUDE (fares), fares[(trips * 25 + 99) // 100] AS fare_p25,
       fares[(trips * 50 + 99) // 100] AS fare_p50, fares[(trips * 75 + 99) // 100] AS fare_p75,
       fares[(trips * 99 + 99) // 100] AS fare_p99
FROM (
    SELECT pickup_month AS report_month, taxi_type,
           if(airport_fee > 0, 'Airport', 'City') AS trip_category, count(*) AS trips,
           list(fare_amount ORDER BY fare_amount) AS fares
    FROM reportable_trips
    WHERE fare_amount IS NOT NULL
    GROUP BY ALL
)
