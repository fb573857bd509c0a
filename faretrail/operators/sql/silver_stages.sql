-- Silver cleaning stages over trip_records, as DuckDB CTEs: one survivor per
-- trip key (highest total, fare, tip, distance, then the other columns, each
-- descending with nulls last), critical nulls and NaN removed, validity rules,
-- derived columns (durations from whole epoch seconds, half-up rounding on the
-- shortest decimal form), outliers removed.
deduped AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
            ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
                     trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST, RatecodeID DESC NULLS LAST,
                     store_and_fwd_flag DESC NULLS LAST, payment_type DESC NULLS LAST, extra DESC NULLS LAST,
                     mta_tax DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST,
                     congestion_surcharge DESC NULLS LAST, airport_fee DESC NULLS LAST, cbd_congestion_fee DESC NULLS LAST
        ) AS _rn
        FROM trip_records
    ) WHERE _rn = 1
),
no_nulls AS (
    SELECT * FROM deduped
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
),
valid AS (
    SELECT * FROM no_nulls
    WHERE coalesce((fare_amount >= 0 OR VendorID = 2)
              AND (tip_amount >= 0 OR VendorID = 2)
              AND (total_amount >= 0 OR VendorID = 2)
              AND trip_distance > 0
              AND tpep_dropoff_datetime > tpep_pickup_datetime, false)
),
with_minutes AS (
    SELECT *,
        round(CAST(CAST(((floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
                         - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0) AS VARCHAR)
                   AS DECIMAL(38, 20)), 2)::DOUBLE AS trip_duration_minutes
    FROM valid
),
enriched AS (
    SELECT *,
        CASE WHEN trip_duration_minutes > 0
             THEN round(CAST(CAST(trip_distance / (trip_duration_minutes / 60.0) AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE
             ELSE 0.0 END AS average_speed_mph,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        CASE WHEN hour(tpep_pickup_datetime) >= 6 AND hour(tpep_pickup_datetime) < 12 THEN 'Morning'
             WHEN hour(tpep_pickup_datetime) >= 12 AND hour(tpep_pickup_datetime) < 17 THEN 'Afternoon'
             WHEN hour(tpep_pickup_datetime) >= 17 AND hour(tpep_pickup_datetime) < 21 THEN 'Evening'
             ELSE 'Night' END AS time_of_day,
        coalesce(dayofweek(tpep_pickup_datetime) IN (0, 6), false) AS is_weekend
    FROM with_minutes
),
silver AS (
    SELECT * FROM enriched
    WHERE trip_duration_minutes > 0 AND trip_duration_minutes <= 1440
      AND average_speed_mph <= 100 AND trip_distance <= 100
)
