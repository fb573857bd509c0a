SELECT VendorID, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip
FROM silver GROUP BY 1 ORDER BY total_trips DESC, VendorID ASC NULLS FIRST
