SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS pickup_date,
       count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(trip_duration_minutes) AS avg_duration_min
FROM silver GROUP BY 1 ORDER BY 1
