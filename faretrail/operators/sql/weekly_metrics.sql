SELECT CAST(date_trunc('week', CAST(tpep_pickup_datetime AS DATE)) AS DATE) AS week_start,
       count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM silver GROUP BY 1 ORDER BY 1
