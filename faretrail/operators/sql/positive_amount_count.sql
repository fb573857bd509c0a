SELECT count(*) FILTER (WHERE fare_amount > 0 AND tip_amount > 0 AND total_amount > 0) AS positive_rows
FROM trip_records
