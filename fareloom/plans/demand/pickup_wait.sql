WITH waits AS (
    SELECT
        d.dolocationid AS location_id,
        CAST(hour(d.tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
        (epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime)) / 1e6 AS wait
    FROM trips d
    ASOF LEFT JOIN trips p
        ON p.pulocationid = d.dolocationid AND p.tpep_pickup_datetime > d.tpep_dropoff_datetime
)
SELECT
    location_id,
    dropoff_hour,
    count(*) AS dropoff_count,
    count(*) FILTER (wait <= 3600) AS followed_count,
    avg(wait) FILTER (wait <= 3600) AS average_wait_seconds
FROM waits
WHERE location_id IS NOT NULL AND dropoff_hour IS NOT NULL
GROUP BY location_id, dropoff_hour
