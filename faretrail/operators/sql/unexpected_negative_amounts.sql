SELECT * FROM trip_records
WHERE VendorID IS NOT NULL AND VendorID <> 2
  AND (coalesce(fare_amount < 0, false) OR coalesce(tip_amount < 0, false) OR coalesce(total_amount < 0, false))
