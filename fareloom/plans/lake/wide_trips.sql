SELECT
    trips.*,
    p.zone AS pickup_zone,
    p.borough AS pickup_borough,
    d.zone AS dropoff_zone,
    d.borough AS dropoff_borough,
    CAST(tpep_pickup_datetime AS DATE) AS trip_date,
    date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_minutes
FROM trips
LEFT JOIN zones p
    ON pulocationid = TRY_CAST(regexp_extract(p.locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
LEFT JOIN zones d
    ON dolocationid = TRY_CAST(regexp_extract(d.locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
