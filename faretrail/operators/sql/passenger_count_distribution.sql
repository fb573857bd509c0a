SELECT passenger_count, total_trips, total_trips::DOUBLE / sum(total_trips) OVER () AS trip_share
FROM (SELECT passenger_count, count(*) AS total_trips FROM silver GROUP BY 1)
