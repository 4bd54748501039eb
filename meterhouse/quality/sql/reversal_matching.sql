SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime,
       dropoff_location_id, abs(signed) AS amount_cents,
       count(*) FILTER (signed < 0) AS reversals, count(*) FILTER (signed > 0) AS charges,
       greatest(-sum(sign(signed)), 0)::BIGINT AS unmatched_reversals
FROM (SELECT *, round(total_amount * 100)::BIGINT AS signed FROM records)
GROUP BY ALL
HAVING reversals > 0
