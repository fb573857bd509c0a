SELECT s.payment_type, p.description, s.total_trips, s.total_revenue, s.avg_tip,
       s.total_trips::DOUBLE / sum(s.total_trips) OVER () AS trip_share
FROM (SELECT payment_type, count(*) AS total_trips, sum(total_amount) AS total_revenue,
             avg(tip_amount) AS avg_tip FROM silver GROUP BY 1) s
LEFT JOIN payment_types p ON p.payment_type = s.payment_type
