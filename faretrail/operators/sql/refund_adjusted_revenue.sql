WITH sent AS (SELECT DISTINCT * FROM trip_records),
counted AS (
    SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, total_amount AS total
    FROM sent WHERE NOT isnan(total_amount) AND (total_amount > 0 OR (total_amount < 0 AND VendorID = 2))
)
SELECT VendorID, year_month, count(*) FILTER (WHERE total > 0) AS charges, count(*) FILTER (WHERE total < 0) AS refunds,
    coalesce(round(sum(total) FILTER (WHERE total > 0), 2), 0) AS charged,
    coalesce(round(-sum(total) FILTER (WHERE total < 0), 2), 0) AS refunded,
    round(sum(total), 2) AS net_revenue
FROM counted GROUP BY 1, 2
