WITH hours AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('hour', tpep_pickup_datetime), date_trunc('hour', tpep_dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
    FROM silver
),
moments AS (
    SELECT h, h AS t FROM hours
    UNION
    SELECT date_trunc('hour', tpep_pickup_datetime), tpep_pickup_datetime FROM silver
),
levels AS (
    SELECT h, t, (SELECT count(*) FROM silver WHERE tpep_pickup_datetime <= t AND tpep_dropoff_datetime > t) AS n FROM moments
),
times AS (
    SELECT h, sum(epoch_us(least(tpep_dropoff_datetime, h + INTERVAL 1 HOUR)) - epoch_us(greatest(tpep_pickup_datetime, h))) / 3600000000.0 AS a
    FROM hours JOIN silver ON tpep_pickup_datetime < h + INTERVAL 1 HOUR AND tpep_dropoff_datetime > h GROUP BY h
)
SELECT levels.h AS hour_start, max(n) AS peak_trips, min_by(t, (-n, t)) AS peak_at, any_value(a) AS avg_trips
FROM levels JOIN times USING (h) GROUP BY levels.h
