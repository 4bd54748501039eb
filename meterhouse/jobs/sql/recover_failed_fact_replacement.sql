SELECT taxi_type, pickup_month,
       count(*) FILTER (basis = 'first') AS first_rows,
       ifnull(sum(total_amount) FILTER (basis = 'first'), 0) AS first_total,
       count(*) FILTER (basis = 'rebuilt') AS second_rows,
       ifnull(sum(total_amount) FILTER (basis = 'rebuilt'), 0) AS second_total,
       second_rows AS final_rows, second_total AS final_total
FROM facts
WHERE basis IN ('first', 'rebuilt')
GROUP BY taxi_type, pickup_month
