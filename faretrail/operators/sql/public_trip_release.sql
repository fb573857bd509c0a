WITH placed AS (
    SELECT s.pickup_date, s.PULocationID, s.DOLocationID, coalesce(p.Borough, 'Unknown') AS pickup_borough, coalesce(d.Borough, 'Unknown') AS dropoff_borough,
        round(trip_distance) AS miles, round(total_amount) AS total,
        count(*) OVER (PARTITION BY s.pickup_date, s.PULocationID, s.DOLocationID) AS n
    FROM silver s LEFT JOIN taxi_zones p ON p.LocationID = s.PULocationID LEFT JOIN taxi_zones d ON d.LocationID = s.DOLocationID
),
rest AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_date, pickup_borough, dropoff_borough) AS m FROM placed WHERE n < 5
)
SELECT pickup_date, PULocationID, DOLocationID, pickup_borough, dropoff_borough, miles, total FROM placed WHERE n >= 5
UNION ALL
SELECT pickup_date, NULL, NULL, pickup_borough, dropoff_borough, miles, total FROM rest WHERE m >= 5
