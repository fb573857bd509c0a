SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration,
       avg(tip_amount) AS avg_tip, min(tpep_pickup_datetime) AS earliest_trip,
       max(tpep_pickup_datetime) AS latest_trip
FROM silver
