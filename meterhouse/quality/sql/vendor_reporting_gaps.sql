WITH gaps AS (
    SELECT taxi_type, vendor_id, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY taxi_type, vendor_id ORDER BY day) - 1 AS gap_end
    FROM (SELECT DISTINCT taxi_type, vendor_id, pickup_datetime::DATE AS day
          FROM records WHERE vendor_id IS NOT NULL)
    QUALIFY gap_start <= gap_end
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       (SELECT count(*) FROM records r
        WHERE r.taxi_type = gaps.taxi_type AND r.vendor_id <> gaps.vendor_id
          AND r.pickup_datetime::DATE BETWEEN gap_start AND gap_end) AS other_vendor_rows
FROM gaps
