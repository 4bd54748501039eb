WITH months AS (
    SELECT pickup_month AS report_month, taxi_type, count(*) AS trips,
           round(ifnull(sum(total_amount), 0), 2) AS revenue
    FROM reportable_trips
    GROUP BY ALL
)
SELECT m.*, m.revenue / nullif(last_month.revenue, 0) AS month_ratio,
       m.revenue / nullif(last_year.revenue, 0) AS year_ratio,
       (SELECT sum(y.revenue) FROM months y
        WHERE y.taxi_type = m.taxi_type
          AND y.report_month BETWEEN date_trunc('year', m.report_month) AND m.report_month)
           AS year_to_date_revenue
FROM months m
LEFT JOIN months last_month ON last_month.taxi_type = m.taxi_type
                           AND last_month.report_month = m.report_month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.taxi_type = m.taxi_type
                          AND last_year.report_month = m.report_month - INTERVAL 1 YEAR
