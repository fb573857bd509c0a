WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
            ORDER BY revised_at DESC, revision_id DESC) AS rk
        FROM trip_revisions
    ) WHERE rk = 1
),
revised_feed AS (
    SELECT * FROM trip_records t
    WHERE NOT EXISTS (
        SELECT 1 FROM latest l
        WHERE l.VendorID IS NOT DISTINCT FROM t.VendorID
          AND l.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime
          AND l.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime
          AND l.PULocationID IS NOT DISTINCT FROM t.PULocationID
          AND l.DOLocationID IS NOT DISTINCT FROM t.DOLocationID)
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee FROM latest
),
{{stages:revised_feed}}
SELECT * FROM silver
