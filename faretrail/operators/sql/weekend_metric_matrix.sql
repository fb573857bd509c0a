WITH w AS (SELECT coalesce(dayofweek(tpep_pickup_datetime) IN (0, 6), false) AS is_weekend, count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip FROM silver GROUP BY 1)
SELECT 'avg_fare' AS metric, max(avg_fare) FILTER (WHERE NOT is_weekend) AS Weekday, max(avg_fare) FILTER (WHERE is_weekend) AS Weekend FROM w
UNION ALL SELECT 'avg_distance', max(avg_distance) FILTER (WHERE NOT is_weekend), max(avg_distance) FILTER (WHERE is_weekend) FROM w
UNION ALL SELECT 'avg_tip', max(avg_tip) FILTER (WHERE NOT is_weekend), max(avg_tip) FILTER (WHERE is_weekend) FROM w
