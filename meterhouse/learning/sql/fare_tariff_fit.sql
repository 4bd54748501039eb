WITH metered AS (
    SELECT taxi_type, trip_distance AS miles, microseconds / 6e7 AS minutes, fare_amount AS fare
    FROM trips
    WHERE rate_code_id = 1 AND miles > 0 AND miles <= 100 AND fare > 0 AND fare <= 400
      AND minutes BETWEEN 1 AND 180
), partialled AS (
    -- The rate per minute is the slope of the fare on what the miles leave of the minutes.
    SELECT *, minutes - miles * regr_slope(minutes, miles) OVER own AS spare_minutes
    FROM metered WINDOW own AS (PARTITION BY taxi_type)
), timed AS (
    SELECT *, CASE WHEN min(miles) OVER own < max(miles) OVER own
                    AND min(minutes) OVER own < max(minutes) OVER own
                    AND regr_r2(minutes, miles) OVER own < 1 - 1e-12
                   THEN regr_slope(fare, if(isnan(spare_minutes), 0, spare_minutes)) OVER own
              END AS per_minute
    FROM partialled WINDOW own AS (PARTITION BY taxi_type)
), fitted AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER own AS per_mile,
           regr_intercept(fare - per_minute * minutes, miles) OVER own AS base_fare
    FROM timed WINDOW own AS (PARTITION BY taxi_type)
)
SELECT taxi_type, count(*) AS trips, base_fare, per_mile, per_minute,
       sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM fitted
GROUP BY taxi_type, base_fare, per_mile, per_minute
