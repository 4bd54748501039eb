SELECT taxi_type, file_month, outcome, count(*) AS row_count,
       round(ifnull(sum(total_amount), 0), 2) AS amount
FROM (
    SELECT taxi_type, file_month, total_amount,
           if(pickup_month = file_month, 'no_vendor', 'outside_month') AS outcome
    FROM first_rows
    WHERE pickup_month IS DISTINCT FROM file_month OR vendor_id IS NULL
    UNION ALL
    SELECT taxi_type, file_month, total_amount,
           CASE WHEN version_number > 1 THEN 'duplicate'
                WHEN payment_type IN (4, 6) THEN 'disputed_or_voided'
                ELSE 'reported' END
    FROM issued_versions
    WHERE issue = 'first'
)
GROUP BY ALL
