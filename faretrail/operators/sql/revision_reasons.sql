WITH messages AS (
    SELECT DISTINCT ON (revision_id) * FROM trip_revisions
),
versions AS (
    SELECT *, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS revised_at, NULL::VARCHAR AS revision_reason FROM deduped
    UNION ALL BY NAME
    SELECT * FROM messages
),
changes AS (
    SELECT *, total_amount - lag(total_amount) OVER (
        PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
        ORDER BY revised_at NULLS FIRST, revision_id) AS change
    FROM versions
)
SELECT lower(trim(coalesce(revision_reason, ''), E' \t\n\r\v\f')) AS reason,
    count(*) AS revisions,
    count(DISTINCT row(VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)) AS trips,
    coalesce(round(sum(change) FILTER (WHERE NOT isnan(change)), 2), 0) AS net_adjustment
FROM changes WHERE revision_id IS NOT NULL GROUP BY 1
