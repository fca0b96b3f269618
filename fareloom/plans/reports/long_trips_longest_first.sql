SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_minutes
FROM trips
WHERE passenger_count > 2 AND trip_distance > 5
ORDER BY duration_minutes DESC NULLS LAST
