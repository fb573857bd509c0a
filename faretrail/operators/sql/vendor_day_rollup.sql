SELECT 'vendor_day' AS level, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM silver GROUP BY 2, 3
UNION ALL
SELECT 'day', CAST(tpep_pickup_datetime AS DATE), NULL, count(*), sum(total_amount) FROM silver GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(total_amount) FROM silver
