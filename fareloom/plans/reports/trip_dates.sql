SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    CAST(tpep_pickup_datetime AS DATE) AS trip_date
FROM trips
