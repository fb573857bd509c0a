WITH long AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS m,
        unnest(['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee', 'cbd_congestion_fee']) AS c,
        unnest([trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee]) AS x
    FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
),
sizes AS (SELECT c, m, count(*) AS n, count(x) AS k FROM long GROUP BY c, m),
pairs AS (SELECT a.c, a.m, b.m AS pm, a.n, a.k, b.n AS pn, b.k AS pk FROM sizes a JOIN sizes b ON a.c = b.c AND a.m = b.m + INTERVAL 1 MONTH),
steps AS (
    SELECT p.c, p.m, x, sum(CASE WHEN l.m = p.m THEN 1.0 / p.k ELSE 0 END) AS a, sum(CASE WHEN l.m = p.pm THEN 1.0 / p.pk ELSE 0 END) AS b
    FROM pairs p JOIN long l ON l.c = p.c AND l.m IN (p.m, p.pm) AND x IS NOT NULL GROUP BY 1, 2, 3
),
sums AS (SELECT c, m, abs(sum(a - b) OVER (PARTITION BY c, m ORDER BY x)) AS d FROM steps)
SELECT c AS column_name, strftime(m, '%Y-%m') AS year_month, any_value((n - k) / n) AS null_share, any_value((pn - pk) / pn) AS previous_null_share,
    CASE WHEN min(k) > 0 AND min(pk) > 0 THEN (SELECT max(d) FROM sums s WHERE s.c = pairs.c AND s.m = pairs.m) END AS drift
FROM pairs GROUP BY c, m
