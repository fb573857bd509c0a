WITH r AS (SELECT VendorID, count(*) AS n FROM trip_records GROUP BY 1),
d AS (SELECT VendorID, count(*) AS n FROM deduped GROUP BY 1),
nn AS (SELECT VendorID, count(*) AS n FROM no_nulls GROUP BY 1),
v AS (SELECT VendorID, count(*) AS n FROM valid GROUP BY 1),
s AS (SELECT VendorID, count(*) AS n FROM silver GROUP BY 1)
SELECT r.VendorID, r.n AS raw_rows, r.n - d.n AS dedup_removed,
       d.n - coalesce(nn.n, 0) AS critical_nulls_removed,
       coalesce(nn.n, 0) - coalesce(v.n, 0) AS validity_removed,
       coalesce(v.n, 0) - coalesce(s.n, 0) AS outliers_removed,
       coalesce(s.n, 0) AS silver_rows,
       coalesce(s.n, 0)::DOUBLE / r.n AS kept_share
FROM r JOIN d ON r.VendorID IS NOT DISTINCT FROM d.VendorID
LEFT JOIN nn ON r.VendorID IS NOT DISTINCT FROM nn.VendorID
LEFT JOIN v ON r.VendorID IS NOT DISTINCT FROM v.VendorID
LEFT JOIN s ON r.VendorID IS NOT DISTINCT FROM s.VendorID
