WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips FROM silver GROUP BY 1)
SELECT d.pickup_date, d.total_trips, coalesce(p.total_trips, 0) AS prev_day_trips,
       CASE WHEN coalesce(p.total_trips, 0) > 0
            THEN 100.0 * (d.total_trips - p.total_trips) / p.total_trips END AS change_pct
FROM d LEFT JOIN d p ON p.pickup_date = d.pickup_date - 1
