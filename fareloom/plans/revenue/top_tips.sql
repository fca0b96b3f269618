SELECT
    borough,
    CAST(tpep_pickup_datetime AS DATE) AS trip_date,
    CAST(rank() OVER (PARTITION BY borough, trip_date ORDER BY tip_amount DESC) AS INT) AS tip_rank,
    trips.*
FROM trips
JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(tip_amount) AND tip_amount > 0
QUALIFY tip_rank <= 3
