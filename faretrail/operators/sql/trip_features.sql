WITH raw_minutes AS (
    SELECT *,
        round(CAST(CAST(((floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
                         - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0) AS VARCHAR)
                   AS DECIMAL(38, 20)), 2)::DOUBLE AS trip_duration_minutes
    FROM trip_records
)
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
FROM raw_minutes
