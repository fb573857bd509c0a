SELECT pickup_date, zone_rank, PULocationID, total_trips FROM (
    SELECT pickup_date, PULocationID, total_trips,
           CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY total_trips DESC, PULocationID) AS INTEGER) AS zone_rank
    FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS total_trips
          FROM silver GROUP BY 1, 2)
) WHERE zone_rank <= 5
