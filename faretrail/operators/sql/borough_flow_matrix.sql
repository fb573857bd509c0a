SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
       count(*) AS total_trips, sum(s.total_amount) AS total_revenue
FROM silver s
LEFT JOIN taxi_zones pz ON pz.LocationID = s.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = s.DOLocationID
GROUP BY 1, 2
