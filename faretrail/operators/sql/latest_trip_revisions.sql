WITH m AS (SELECT DISTINCT * EXCLUDE (revision_reason) FROM trip_revisions),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
        ORDER BY revised_at DESC, revision_id DESC) AS rk,
        count(*) OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID) AS revision_count
    FROM m
)
SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1
