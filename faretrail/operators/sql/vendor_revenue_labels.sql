WITH v AS (SELECT VendorID, count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip FROM silver GROUP BY 1)
SELECT CAST(VendorID AS VARCHAR) AS vendor, total_revenue / 1000000.0 AS revenue_millions, total_trips,
       format('{:,} trips', total_trips) AS label
FROM v ORDER BY total_trips DESC, vendor ASC NULLS FIRST
