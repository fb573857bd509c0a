WITH survivors AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee FROM silver)
SELECT *, 'dedup' AS reject_stage FROM (SELECT * FROM trip_records EXCEPT ALL SELECT * FROM deduped)
UNION ALL
SELECT *, 'critical_nulls' FROM (SELECT * FROM deduped EXCEPT ALL SELECT * FROM no_nulls)
UNION ALL
SELECT *, 'validity' FROM (SELECT * FROM no_nulls EXCEPT ALL SELECT * FROM valid)
UNION ALL
SELECT *, 'outliers' FROM (SELECT * FROM valid EXCEPT ALL SELECT * FROM survivors)
