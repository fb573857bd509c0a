SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, t.PULocationID, t.DOLocationID, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.airport_fee, t.cbd_congestion_fee,
       CASE WHEN pu_unknown AND do_unknown THEN 'both' WHEN pu_unknown THEN 'pickup' ELSE 'dropoff' END AS unmatched_side
FROM (
    SELECT *,
           PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones) AS pu_unknown,
           DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) AS do_unknown
    FROM trip_records
) t
WHERE pu_unknown OR do_unknown
