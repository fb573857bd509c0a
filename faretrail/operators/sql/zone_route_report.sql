SELECT r.PULocationID, r.DOLocationID, r.trip_count, r.total_revenue, r.avg_fare,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM (SELECT PULocationID, DOLocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue,
             avg(fare_amount) AS avg_fare FROM silver GROUP BY 1, 2) r
LEFT JOIN taxi_zones pz ON pz.LocationID = r.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = r.DOLocationID
