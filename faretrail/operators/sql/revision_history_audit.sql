WITH per_key AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
           count(DISTINCT revision_id) AS revisions, count(*) - count(DISTINCT revision_id) AS resent,
           min(revised_at) AS first_revised_at, max(revised_at) AS last_revised_at
    FROM trip_revisions GROUP BY ALL
), at_last AS (
    SELECT r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.PULocationID, r.DOLocationID,
           count(DISTINCT r.revision_id) AS ids
    FROM trip_revisions r JOIN per_key k
      ON r.VendorID IS NOT DISTINCT FROM k.VendorID AND r.tpep_pickup_datetime IS NOT DISTINCT FROM k.tpep_pickup_datetime
     AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM k.tpep_dropoff_datetime
     AND r.PULocationID IS NOT DISTINCT FROM k.PULocationID AND r.DOLocationID IS NOT DISTINCT FROM k.DOLocationID
     AND r.revised_at = k.last_revised_at
    GROUP BY ALL
), feed AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM trip_records
)
SELECT k.*, a.ids > 1 AS latest_tied,
       EXISTS (SELECT 1 FROM feed f WHERE f.VendorID IS NOT DISTINCT FROM k.VendorID
               AND f.tpep_pickup_datetime IS NOT DISTINCT FROM k.tpep_pickup_datetime
               AND f.tpep_dropoff_datetime IS NOT DISTINCT FROM k.tpep_dropoff_datetime
               AND f.PULocationID IS NOT DISTINCT FROM k.PULocationID
               AND f.DOLocationID IS NOT DISTINCT FROM k.DOLocationID) AS in_trip_records
FROM per_key k JOIN at_last a
  ON a.VendorID IS NOT DISTINCT FROM k.VendorID AND a.tpep_pickup_datetime IS NOT DISTINCT FROM k.tpep_pickup_datetime
 AND a.tpep_dropoff_datetime IS NOT DISTINCT FROM k.tpep_dropoff_datetime
 AND a.PULocationID IS NOT DISTINCT FROM k.PULocationID AND a.DOLocationID IS NOT DISTINCT FROM k.DOLocationID
