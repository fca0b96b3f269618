SELECT
    p.borough AS pickup_borough,
    d.borough AS dropoff_borough,
    count(*) AS trip_count,
    TRY_CAST(sum(total_amount) AS DECIMAL(15, 2)) AS total_revenue,
    avg(fare_amount) AS average_fare,
    count(*) / sum(count(*)) OVER (PARTITION BY p.borough) AS origin_share
FROM trips
JOIN zones p ON pulocationid = TRY_CAST(regexp_extract(p.locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
JOIN zones d ON dolocationid = TRY_CAST(regexp_extract(d.locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY p.borough, d.borough
