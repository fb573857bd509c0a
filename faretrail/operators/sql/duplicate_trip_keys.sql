SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, count(*) AS count
FROM trip_records
GROUP BY ALL HAVING count(*) > 1
