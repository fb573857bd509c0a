SELECT PULocationID, DOLocationID, count(*) AS trip_count,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1, 2
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 20
