SELECT VendorID, count(*) AS n_rows,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS held_rows,
       count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL AND upper(trim(store_and_fwd_flag)) NOT IN ('Y', 'N')) AS odd_flag_rows,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_flag_rows,
       (count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y'))::DOUBLE / count(*) AS held_share
FROM trip_records GROUP BY 1
