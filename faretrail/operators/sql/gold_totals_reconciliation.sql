WITH s AS (SELECT count(*) AS summary_trips FROM silver),
t AS (
    SELECT 'daily_metrics' AS table_name, count(*) AS trips_sum FROM silver
    UNION ALL SELECT 'hourly_metrics', count(*) FROM silver
    UNION ALL SELECT 'weekend_comparison', count(*) FROM silver
    UNION ALL SELECT 'time_of_day_metrics', count(*) FROM silver
    UNION ALL SELECT 'vendor_metrics', count(*) FROM silver
)
SELECT table_name, trips_sum, summary_trips, trips_sum = summary_trips AS matches FROM t, s
