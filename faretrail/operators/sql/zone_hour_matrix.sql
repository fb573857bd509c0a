SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS total_trips,
       avg(fare_amount) AS avg_fare
FROM silver GROUP BY 1, 2
