SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS card_trips,
       avg(100.0 * tip_amount / fare_amount) AS avg_tip_pct,
       (count(*) FILTER (WHERE tip_amount = 0))::DOUBLE / count(*) AS zero_tip_share
FROM silver
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
GROUP BY 1
