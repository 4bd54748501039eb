SELECT pickup_month AS report_month, vendor_id, count(*) FILTER (at_airport) AS airport_pickups,
       count(*) FILTER (at_airport AND NOT charged) AS missed_fees,
       count(*) FILTER (charged AND NOT at_airport) AS misplaced_fees,
       ifnull(sum(airport_fee) FILTER (charged AND NOT at_airport), 0) AS misplaced_amount,
       missed_fees / nullif(airport_pickups, 0) AS missed_rate
FROM (SELECT *, ifnull(pickup_service_zone = 'Airfield', false) AS at_airport,
             ifnull(airport_fee > 0, false) AS charged
      FROM trips WHERE taxi_type = 'yellow')
GROUP BY pickup_month, vendor_id
