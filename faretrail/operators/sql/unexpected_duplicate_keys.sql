SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, count(*) AS count
FROM trip_records
WHERE VendorID IS NOT NULL AND VendorID <> 2
GROUP BY ALL HAVING count(*) > 1
