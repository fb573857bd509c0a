SELECT * FROM (
SELECT 'VendorID' AS column_name, count(*) FILTER (WHERE VendorID IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'passenger_count' AS column_name, count(*) FILTER (WHERE passenger_count IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'trip_distance' AS column_name, count(*) FILTER (WHERE trip_distance IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'RatecodeID' AS column_name, count(*) FILTER (WHERE RatecodeID IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'PULocationID' AS column_name, count(*) FILTER (WHERE PULocationID IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'DOLocationID' AS column_name, count(*) FILTER (WHERE DOLocationID IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'extra' AS column_name, count(*) FILTER (WHERE extra IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'mta_tax' AS column_name, count(*) FILTER (WHERE mta_tax IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'tip_amount' AS column_name, count(*) FILTER (WHERE tip_amount IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) FILTER (WHERE tolls_amount IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) FILTER (WHERE improvement_surcharge IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'airport_fee' AS column_name, count(*) FILTER (WHERE airport_fee IS NULL) AS null_count FROM deduped UNION ALL
SELECT 'cbd_congestion_fee' AS column_name, count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS null_count FROM deduped
) WHERE null_count > 0
