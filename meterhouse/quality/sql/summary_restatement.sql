WITH sets AS (
    SELECT issue AS name, * FROM issued_trips
    UNION ALL
    SELECT unnest(if(issue = 'first', ['merged', 'stale'], ['merged'])), * EXCLUDE (basis)
    FROM based_trips
    WHERE basis = 'upserted'
)
SELECT taxi_type, pickup_month AS report_month,
       count(*) FILTER (name = 'first') AS first_trips,
       round(ifnull(sum(total_amount) FILTER (name = 'first'), 0), 2) AS first_revenue,
       count(*) FILTER (name = 'reissue') AS reissue_trips,
       round(ifnull(sum(total_amount) FILTER (name = 'reissue'), 0), 2) AS reissue_revenue,
       count(*) FILTER (name = 'stale') AS stale_trips,
       round(ifnull(sum(total_amount) FILTER (name = 'stale'), 0), 2) AS stale_revenue,
       count(*) FILTER (name = 'merged') AS merged_trips,
       round(ifnull(sum(total_amount) FILTER (name = 'merged'), 0), 2) AS merged_revenue
FROM replaced_months
LEFT JOIN (FROM sets WHERE payment_type NOT IN (4, 6)) USING (taxi_type, pickup_month)
GROUP BY ALL
