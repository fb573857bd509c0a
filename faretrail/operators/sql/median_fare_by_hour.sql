WITH f AS (
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, fare_amount,
           row_number() OVER (PARTITION BY hour(tpep_pickup_datetime) ORDER BY fare_amount) AS rk,
           count(*) OVER (PARTITION BY hour(tpep_pickup_datetime)) AS n
    FROM silver
)
SELECT pickup_hour, max(n) AS n,
       min(fare_amount) FILTER (WHERE rk * 2 >= n) AS median_fare,
       min(fare_amount) FILTER (WHERE rk * 10 >= n * 9) AS p90_fare
FROM f GROUP BY 1
