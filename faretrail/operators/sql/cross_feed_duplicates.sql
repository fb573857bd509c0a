WITH cur AS (
    SELECT CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
           count(*) AS current_rows
    FROM trip_records
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    GROUP BY ALL
), leg AS (
    SELECT CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
           count(*) AS legacy_rows
    FROM legacy_trip_records
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    GROUP BY ALL
)
SELECT cur.VendorID, cur.tpep_pickup_datetime, cur.tpep_dropoff_datetime, cur.PULocationID, cur.DOLocationID,
       current_rows, legacy_rows
FROM cur JOIN leg USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)
