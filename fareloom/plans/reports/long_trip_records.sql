SELECT * FROM trips WHERE passenger_count > 2 AND trip_distance > 5
