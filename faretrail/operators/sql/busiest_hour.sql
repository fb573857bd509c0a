WITH hourly AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare FROM silver GROUP BY 1)
SELECT pickup_hour, total_trips FROM hourly ORDER BY total_trips DESC, pickup_hour LIMIT 1
