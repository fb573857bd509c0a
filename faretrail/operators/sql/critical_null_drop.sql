SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
