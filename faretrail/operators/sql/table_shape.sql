SELECT count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'trip_records') AS n_columns
FROM trip_records
