WITH messages AS (
    SELECT DISTINCT ON (revision_id) * FROM trip_revisions
),
versions AS (
    SELECT *, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS valid_from FROM deduped
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, revision_reason), revised_at AS valid_from FROM messages
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
    row_number() OVER w AS version, revision_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(revision_id) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY valid_from NULLS FIRST, revision_id)
