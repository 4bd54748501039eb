WITH fares AS (
    SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_location_id,
           round(fare_amount * 100)::BIGINT AS fare_cents
    FROM trips
    WHERE fare_amount IS NOT NULL
), quartiles AS (
    SELECT pickup_location_id, dropoff_location_id,
           list_sort(list(fare_cents))[(count(*) + 3) // 4] AS q1_cents,
           list_sort(list(fare_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT *
FROM fares JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
