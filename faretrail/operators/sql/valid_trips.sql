SELECT * FROM trip_records
WHERE coalesce((fare_amount >= 0 OR VendorID = 2)
          AND (tip_amount >= 0 OR VendorID = 2)
          AND (total_amount >= 0 OR VendorID = 2)
          AND trip_distance > 0
          AND tpep_dropoff_datetime > tpep_pickup_datetime, false)
