SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS n_rows,
       count(DISTINCT VendorID) AS n_vendors
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND (tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2025-04-01 00:00:00')
GROUP BY 1
