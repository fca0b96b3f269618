WITH pairs AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds
    FROM trips
    JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
)
SELECT
    borough,
    CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_weekday,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    count(*) AS trip_count,
    avg(seconds / 60) AS average_minutes,
    sum(trip_distance) / sum(seconds / 3600) AS speed_mph
FROM pairs
WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 200
GROUP BY borough, pickup_weekday, pickup_hour
