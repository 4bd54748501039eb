WITH gaps AS (
    SELECT pickup_month, taxi_type, vendor_id,
           (round(total_amount * 100) - list_sum([round(ifnull(part, 0) * 100) FOR part IN [
               fare_amount, surcharge_amount, mta_tax, creditcard_tip_amount, tolls_amount,
               ehail_fee, improvement_surcharge, airport_fee, congestion_surcharge,
               cbd_congestion_fee]]))::BIGINT AS gap
    FROM records
    WHERE total_amount IS NOT NULL
)
SELECT pickup_month, taxi_type, vendor_id, count(*) AS checked_rows,
       count(*) FILTER (gap <> 0) AS mismatched_rows, sum(gap)::BIGINT AS net_gap_cents,
       first(gap ORDER BY frequency DESC, gap) FILTER (gap <> 0) AS usual_gap_cents
FROM (SELECT *, count(*) OVER (PARTITION BY pickup_month, taxi_type, vendor_id, gap) AS frequency
      FROM gaps)
GROUP BY ALL
