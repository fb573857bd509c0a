WITH c AS (
    SELECT (SELECT count(*) FROM trip_records) AS r0, (SELECT count(*) FROM deduped) AS r1,
           (SELECT count(*) FROM no_nulls) AS r2, (SELECT count(*) FROM valid) AS r3,
           (SELECT count(*) FROM silver) AS r4
)
SELECT 1 AS step, 'dedup' AS stage, r0 AS rows_in, r0 - r1 AS rows_removed, r1 AS rows_out FROM c
UNION ALL SELECT 2, 'critical_nulls', r1, r1 - r2, r2 FROM c
UNION ALL SELECT 3, 'validity', r2, r2 - r3, r3 FROM c
UNION ALL SELECT 4, 'outliers', r3, r3 - r4, r4 FROM c
