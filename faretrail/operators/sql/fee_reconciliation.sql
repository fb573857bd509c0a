WITH parts AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
           round(
               CAST(CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 0 ELSE fare_amount END AS DECIMAL(20, 6))
             + CAST(CASE WHEN extra IS NULL OR isnan(extra) THEN 0 ELSE extra END AS DECIMAL(20, 6))
             + CAST(CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0 ELSE mta_tax END AS DECIMAL(20, 6))
             + CAST(CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0 ELSE tip_amount END AS DECIMAL(20, 6))
             + CAST(CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0 ELSE tolls_amount END AS DECIMAL(20, 6))
             + CAST(CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0 ELSE improvement_surcharge END AS DECIMAL(20, 6))
             + CAST(CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0 ELSE congestion_surcharge END AS DECIMAL(20, 6))
             + CAST(CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0 ELSE airport_fee END AS DECIMAL(20, 6))
             + CAST(CASE WHEN cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee) THEN 0 ELSE cbd_congestion_fee END AS DECIMAL(20, 6)),
           2) AS component_sum_d
    FROM trip_records
    WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       CAST(component_sum_d AS DOUBLE) AS component_sum,
       CAST(round(CAST(total_amount AS DECIMAL(20, 6)) - component_sum_d, 2) AS DOUBLE) AS difference
FROM parts
WHERE round(CAST(total_amount AS DECIMAL(20, 6)) - component_sum_d, 2) <> 0
