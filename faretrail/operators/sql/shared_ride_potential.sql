WITH gaps AS (
    SELECT PULocationID AS pu, DOLocationID AS dz, tpep_pickup_datetime AS t,
        coalesce((t > lag(t) OVER (PARTITION BY pu, dz ORDER BY t) + INTERVAL 10 MINUTE)::INTEGER, 0) AS fresh
    FROM silver
),
numbered AS (SELECT pu, dz, sum(fresh) OVER (PARTITION BY pu, dz ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain FROM gaps),
chains AS (SELECT pu, dz, chain, count(*) AS n FROM numbered GROUP BY ALL)
SELECT pu AS PULocationID, dz AS DOLocationID, sum(n)::BIGINT AS trips, sum(n // 2)::BIGINT AS shared_rides, sum(n - n // 2)::BIGINT AS cabs_needed
FROM chains GROUP BY 1, 2
