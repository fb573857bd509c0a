WITH latest AS (
    SELECT DISTINCT ON (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID) * EXCLUDE (revision_id, revised_at, revision_reason)
    FROM trip_revisions
    ORDER BY revised_at DESC, revision_id DESC
),
whole AS (
    SELECT *, 'current' AS source_feed FROM trip_records
    UNION ALL BY NAME
    SELECT * REPLACE (VendorID::INTEGER AS VendorID, PULocationID::INTEGER AS PULocationID, DOLocationID::INTEGER AS DOLocationID,
        CASE WHEN passenger_count = floor(passenger_count) THEN try_cast(passenger_count AS BIGINT) END AS passenger_count,
        CASE WHEN RatecodeID = floor(RatecodeID) THEN try_cast(RatecodeID AS BIGINT) END AS RatecodeID), 'legacy' AS source_feed
    FROM legacy_trip_records
),
delivered AS (
    SELECT * FROM whole t WHERE NOT EXISTS (
        SELECT 1 FROM latest l
        WHERE l.VendorID IS NOT DISTINCT FROM t.VendorID
          AND l.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime
          AND l.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime
          AND l.PULocationID IS NOT DISTINCT FROM t.PULocationID
          AND l.DOLocationID IS NOT DISTINCT FROM t.DOLocationID)
    UNION ALL BY NAME
    SELECT *, 'revision' AS source_feed FROM latest
),
best AS (
    SELECT DISTINCT ON (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID) *
    FROM delivered
    ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, source_feed,
        passenger_count DESC NULLS LAST, RatecodeID DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, payment_type DESC NULLS LAST, extra DESC NULLS LAST,
        mta_tax DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST,
        congestion_surcharge DESC NULLS LAST, airport_fee DESC NULLS LAST, cbd_congestion_fee DESC NULLS LAST
),
{{stages:best}}
SELECT * EXCLUDE (source_feed), source_feed FROM silver
