SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    tip_amount,
    CAST(tpep_pickup_datetime AS DATE) AS trip_date
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
QUALIFY tip_amount = max(tip_amount) OVER (PARTITION BY trip_date)
ORDER BY trip_date
