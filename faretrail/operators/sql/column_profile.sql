-- One row per numeric or text column of trip_records, in table order.
SELECT 'VendorID' AS column_name, count(VendorID) AS count, avg(VendorID::DOUBLE) AS mean, CASE WHEN count(VendorID) >= 2 THEN stddev_samp(VendorID::DOUBLE) END AS stddev, min(VendorID::DOUBLE) AS min, max(VendorID::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'passenger_count' AS column_name, count(passenger_count) AS count, avg(passenger_count::DOUBLE) AS mean, CASE WHEN count(passenger_count) >= 2 THEN stddev_samp(passenger_count::DOUBLE) END AS stddev, min(passenger_count::DOUBLE) AS min, max(passenger_count::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'trip_distance' AS column_name, count(trip_distance) AS count, avg(trip_distance::DOUBLE) AS mean, CASE WHEN count(trip_distance) >= 2 THEN stddev_samp(trip_distance::DOUBLE) END AS stddev, min(trip_distance::DOUBLE) AS min, max(trip_distance::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'RatecodeID' AS column_name, count(RatecodeID) AS count, avg(RatecodeID::DOUBLE) AS mean, CASE WHEN count(RatecodeID) >= 2 THEN stddev_samp(RatecodeID::DOUBLE) END AS stddev, min(RatecodeID::DOUBLE) AS min, max(RatecodeID::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'PULocationID' AS column_name, count(PULocationID) AS count, avg(PULocationID::DOUBLE) AS mean, CASE WHEN count(PULocationID) >= 2 THEN stddev_samp(PULocationID::DOUBLE) END AS stddev, min(PULocationID::DOUBLE) AS min, max(PULocationID::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'DOLocationID' AS column_name, count(DOLocationID) AS count, avg(DOLocationID::DOUBLE) AS mean, CASE WHEN count(DOLocationID) >= 2 THEN stddev_samp(DOLocationID::DOUBLE) END AS stddev, min(DOLocationID::DOUBLE) AS min, max(DOLocationID::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'payment_type' AS column_name, count(payment_type) AS count, avg(payment_type::DOUBLE) AS mean, CASE WHEN count(payment_type) >= 2 THEN stddev_samp(payment_type::DOUBLE) END AS stddev, min(payment_type::DOUBLE) AS min, max(payment_type::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'fare_amount' AS column_name, count(fare_amount) AS count, avg(fare_amount::DOUBLE) AS mean, CASE WHEN count(fare_amount) >= 2 THEN stddev_samp(fare_amount::DOUBLE) END AS stddev, min(fare_amount::DOUBLE) AS min, max(fare_amount::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'extra' AS column_name, count(extra) AS count, avg(extra::DOUBLE) AS mean, CASE WHEN count(extra) >= 2 THEN stddev_samp(extra::DOUBLE) END AS stddev, min(extra::DOUBLE) AS min, max(extra::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'mta_tax' AS column_name, count(mta_tax) AS count, avg(mta_tax::DOUBLE) AS mean, CASE WHEN count(mta_tax) >= 2 THEN stddev_samp(mta_tax::DOUBLE) END AS stddev, min(mta_tax::DOUBLE) AS min, max(mta_tax::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'tip_amount' AS column_name, count(tip_amount) AS count, avg(tip_amount::DOUBLE) AS mean, CASE WHEN count(tip_amount) >= 2 THEN stddev_samp(tip_amount::DOUBLE) END AS stddev, min(tip_amount::DOUBLE) AS min, max(tip_amount::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'tolls_amount' AS column_name, count(tolls_amount) AS count, avg(tolls_amount::DOUBLE) AS mean, CASE WHEN count(tolls_amount) >= 2 THEN stddev_samp(tolls_amount::DOUBLE) END AS stddev, min(tolls_amount::DOUBLE) AS min, max(tolls_amount::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(improvement_surcharge) AS count, avg(improvement_surcharge::DOUBLE) AS mean, CASE WHEN count(improvement_surcharge) >= 2 THEN stddev_samp(improvement_surcharge::DOUBLE) END AS stddev, min(improvement_surcharge::DOUBLE) AS min, max(improvement_surcharge::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'total_amount' AS column_name, count(total_amount) AS count, avg(total_amount::DOUBLE) AS mean, CASE WHEN count(total_amount) >= 2 THEN stddev_samp(total_amount::DOUBLE) END AS stddev, min(total_amount::DOUBLE) AS min, max(total_amount::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(congestion_surcharge) AS count, avg(congestion_surcharge::DOUBLE) AS mean, CASE WHEN count(congestion_surcharge) >= 2 THEN stddev_samp(congestion_surcharge::DOUBLE) END AS stddev, min(congestion_surcharge::DOUBLE) AS min, max(congestion_surcharge::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'airport_fee' AS column_name, count(airport_fee) AS count, avg(airport_fee::DOUBLE) AS mean, CASE WHEN count(airport_fee) >= 2 THEN stddev_samp(airport_fee::DOUBLE) END AS stddev, min(airport_fee::DOUBLE) AS min, max(airport_fee::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'cbd_congestion_fee' AS column_name, count(cbd_congestion_fee) AS count, avg(cbd_congestion_fee::DOUBLE) AS mean, CASE WHEN count(cbd_congestion_fee) >= 2 THEN stddev_samp(cbd_congestion_fee::DOUBLE) END AS stddev, min(cbd_congestion_fee::DOUBLE) AS min, max(cbd_congestion_fee::DOUBLE) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM trip_records
UNION ALL
SELECT 'store_and_fwd_flag', count(store_and_fwd_flag), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min(store_and_fwd_flag), max(store_and_fwd_flag) FROM trip_records
