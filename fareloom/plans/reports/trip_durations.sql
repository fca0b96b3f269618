SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_minutes
FROM trips
