WITH pairs AS (
    SELECT
        *,
        passenger_count > 2 AND trip_distance > 5 AS is_long,
        date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS minutes
    FROM trips
    JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
)
SELECT
    zone,
    borough,
    count(*) AS trip_count,
    count(*) FILTER (is_long) AS long_trip_count,
    long_trip_count / trip_count AS long_share,
    avg(minutes) FILTER (is_long) AS long_average_minutes,
    avg(fare_amount) FILTER (is_long) AS long_average_fare
FROM pairs
GROUP BY zone, borough
