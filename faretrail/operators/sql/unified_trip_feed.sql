SELECT *, 'current' AS source_feed FROM trip_records
UNION ALL
SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN passenger_count IS NOT NULL AND NOT isnan(passenger_count) AND passenger_count = floor(passenger_count)
            THEN CAST(passenger_count AS BIGINT) END,
       trip_distance,
       CASE WHEN RatecodeID IS NOT NULL AND NOT isnan(RatecodeID) AND RatecodeID = floor(RatecodeID)
            THEN CAST(RatecodeID AS BIGINT) END,
       store_and_fwd_flag, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee, CAST(NULL AS DOUBLE), 'legacy'
FROM legacy_trip_records
