SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       count(*) FILTER (WHERE total_amount > 0) AS n_charges,
       count(*) FILTER (WHERE total_amount < 0) AS n_reversals,
       max(total_amount) FILTER (WHERE total_amount > 0) AS charge_total,
       min(total_amount) FILTER (WHERE total_amount < 0) AS reversal_total,
       max(total_amount) FILTER (WHERE total_amount > 0) = -min(total_amount) FILTER (WHERE total_amount < 0) AS exact_reversal
FROM trip_records
WHERE VendorID = 2 AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
GROUP BY ALL
HAVING count(*) FILTER (WHERE total_amount > 0) > 0 AND count(*) FILTER (WHERE total_amount < 0) > 0
