SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       sum(fare_amount) AS sum_fare_amount, sum(extra) AS sum_extra, sum(mta_tax) AS sum_mta_tax,
       sum(tip_amount) AS sum_tip_amount, sum(tolls_amount) AS sum_tolls_amount,
       sum(improvement_surcharge) AS sum_improvement_surcharge,
       sum(congestion_surcharge) AS sum_congestion_surcharge, sum(airport_fee) AS sum_airport_fee,
       sum(cbd_congestion_fee) AS sum_cbd_congestion_fee, sum(total_amount) AS sum_total_amount
FROM silver GROUP BY 1 ORDER BY 1
