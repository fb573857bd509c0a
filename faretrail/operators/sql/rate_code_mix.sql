SELECT s.RatecodeID, r.description, s.total_trips, s.avg_fare, s.avg_distance
FROM (SELECT RatecodeID, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
             avg(trip_distance) AS avg_distance FROM silver GROUP BY 1) s
LEFT JOIN rate_codes r ON r.RatecodeID = s.RatecodeID
