WITH bands AS (SELECT CASE WHEN hour(tpep_pickup_datetime) >= 6 AND hour(tpep_pickup_datetime) < 12 THEN 'Morning' WHEN hour(tpep_pickup_datetime) >= 12 AND hour(tpep_pickup_datetime) < 18 THEN 'Afternoon' WHEN hour(tpep_pickup_datetime) >= 18 AND hour(tpep_pickup_datetime) < 22 THEN 'Evening' ELSE 'Night' END AS time_of_day, count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance FROM silver GROUP BY 1)
SELECT time_of_day, total_trips / 1000.0 AS trips_thousands, avg_fare FROM bands
