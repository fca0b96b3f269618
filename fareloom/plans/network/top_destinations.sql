SELECT
    p.zone AS pickup_zone,
    p.borough AS pickup_borough,
    d.zone AS dropoff_zone,
    d.borough AS dropoff_borough,
    count(*) AS trip_count,
    CAST(rank() OVER busiest AS INTEGER) AS destination_rank
FROM trips
JOIN zones p ON pulocationid = TRY_CAST(regexp_extract(p.locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
JOIN zones d ON dolocationid = TRY_CAST(regexp_extract(d.locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY p.zone, p.borough, d.zone, d.borough
WINDOW busiest AS (PARTITION BY p.zone, p.borough ORDER BY count(*) DESC)
QUALIFY destination_rank <= 5
