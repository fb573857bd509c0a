WITH arrived AS (
    SELECT tpep_pickup_datetime::DATE AS d, min(received_at) AS came FROM trip_arrivals
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
)
SELECT d AS pickup_date, count(*) AS trips,
    count(*) FILTER (WHERE came < d + INTERVAL 1 DAY) AS trips_day_0, count(*) FILTER (WHERE came < d + INTERVAL 2 DAY) AS trips_day_1,
    count(*) FILTER (WHERE came < d + INTERVAL 3 DAY) AS trips_day_2, count(*) FILTER (WHERE came < d + INTERVAL 4 DAY) AS trips_day_3,
    max(came) AS last_arrival_at, (max(came)::DATE - d)::INTEGER AS days_to_complete
FROM arrived GROUP BY d
