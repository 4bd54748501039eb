SELECT pickup_month AS report_month, taxi_type, count(*) AS total_trips,
       round(ifnull(sum(total_amount), 0), 2) AS total_monthly_revenue,
       round(ifnull(sum(fare_amount), 0), 2) AS net_fare,
       total_monthly_revenue / total_trips AS avg_revenue_per_trip
FROM reportable_trips
GROUP BY pickup_month, taxi_type
