SELECT * FROM enriched
WHERE trip_duration_minutes <= 0 OR trip_duration_minutes > 1440
   OR average_speed_mph > 100 OR trip_distance > 100
