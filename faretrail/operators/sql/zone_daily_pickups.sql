SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       sum(total_amount) AS total_revenue
FROM silver GROUP BY 1, 2
