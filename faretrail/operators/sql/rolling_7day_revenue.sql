SELECT d.pickup_date,
       (SELECT count(*) FROM silver s WHERE CAST(s.tpep_pickup_datetime AS DATE) BETWEEN d.pickup_date - 6 AND d.pickup_date) AS trips_7d,
       (SELECT sum(total_amount) FROM silver s WHERE CAST(s.tpep_pickup_datetime AS DATE) BETWEEN d.pickup_date - 6 AND d.pickup_date) AS revenue_7d
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM silver) d
ORDER BY 1
