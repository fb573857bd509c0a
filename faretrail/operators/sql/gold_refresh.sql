WITH hourly AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare FROM silver GROUP BY 1), bands AS (SELECT CASE WHEN hour(tpep_pickup_datetime) >= 6 AND hour(tpep_pickup_datetime) < 12 THEN 'Morning' WHEN hour(tpep_pickup_datetime) >= 12 AND hour(tpep_pickup_datetime) < 18 THEN 'Afternoon' WHEN hour(tpep_pickup_datetime) >= 18 AND hour(tpep_pickup_datetime) < 22 THEN 'Evening' ELSE 'Night' END AS time_of_day, count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance FROM silver GROUP BY 1),
b AS (SELECT pickup_hour, total_trips FROM hourly ORDER BY total_trips DESC, pickup_hour LIMIT 1),
f AS (SELECT pickup_hour, avg_fare FROM hourly ORDER BY avg_fare DESC, pickup_hour LIMIT 1),
r AS (SELECT time_of_day, total_revenue FROM bands ORDER BY total_revenue DESC, time_of_day LIMIT 1)
SELECT (SELECT pickup_hour FROM b) AS busiest_hour, (SELECT total_trips FROM b) AS busiest_hour_trips,
       (SELECT pickup_hour FROM f) AS highest_fare_hour, (SELECT avg_fare FROM f) AS highest_avg_fare,
       (SELECT time_of_day FROM r) AS top_revenue_band, (SELECT total_revenue FROM r) AS top_band_revenue
