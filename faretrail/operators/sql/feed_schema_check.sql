WITH required(pos, column_name, accepted) AS (
    VALUES (1, 'VendorID', 'integer'), (2, 'tpep_pickup_datetime', 'timestamp'),
           (3, 'tpep_dropoff_datetime', 'timestamp'), (4, 'PULocationID', 'integer'),
           (5, 'DOLocationID', 'integer'), (6, 'trip_distance', 'double'), (7, 'fare_amount', 'double'),
           (8, 'tip_amount', 'double'), (9, 'total_amount', 'double')
),
feeds(feed) AS (VALUES ('trip_records'), ('legacy_trip_records')),
cols AS (
    SELECT table_name AS feed, column_name AS found_name,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS found_type
    FROM information_schema.columns WHERE table_name IN ('trip_records', 'legacy_trip_records')
)
SELECT f.feed, r.column_name, c.found_name, c.found_type,
       c.found_name IS NOT NULL AND (
           (r.accepted = 'integer' AND c.found_type IN ('int', 'bigint'))
        OR (r.accepted = 'timestamp' AND c.found_type IN ('timestamp', 'timestamp_ntz'))
        OR (r.accepted = 'double' AND c.found_type = 'double')) AS ok
FROM feeds f CROSS JOIN required r
LEFT JOIN cols c ON c.feed = f.feed AND lower(c.found_name) = lower(r.column_name)
