WITH ends AS (
    SELECT 'pickup' AS direction, PULocationID AS zone_id, total_amount, fare_amount, trip_distance FROM silver
    UNION ALL
    SELECT 'dropoff', DOLocationID, total_amount, fare_amount, trip_distance FROM silver
)
SELECT z.LocationID, z.Zone AS zone, e.direction, count(*) AS total_trips, sum(e.total_amount) AS total_revenue,
       avg(e.fare_amount) AS avg_fare, avg(e.trip_distance) AS avg_distance
FROM ends e JOIN taxi_zones z ON z.LocationID = e.zone_id AND z.service_zone = 'Airports'
GROUP BY 1, 2, 3
