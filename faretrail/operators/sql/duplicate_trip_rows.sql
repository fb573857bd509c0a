SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID,
       t.passenger_count, t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, t.payment_type, t.fare_amount,
       t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount,
       t.congestion_surcharge, t.airport_fee, t.cbd_congestion_fee
FROM trip_records t
JOIN (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
      FROM trip_records GROUP BY ALL HAVING count(*) > 1) k
  ON t.VendorID = k.VendorID AND t.tpep_pickup_datetime = k.tpep_pickup_datetime
 AND t.tpep_dropoff_datetime = k.tpep_dropoff_datetime AND t.PULocationID = k.PULocationID
 AND t.DOLocationID = k.DOLocationID
