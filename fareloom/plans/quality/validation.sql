WITH known AS (
    SELECT TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS id FROM zones
),
checked AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
            THEN 'missing_time' END,
        CASE WHEN CAST(tpep_pickup_datetime AS DATE) NOT BETWEEN '2024-04-01' AND '2024-06-30'
            THEN 'out_of_period' END,
        CASE WHEN (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6
            NOT BETWEEN 60 AND 10800 THEN 'bad_duration' END,
        CASE WHEN (trip_distance > 0 AND trip_distance <= 200) IS NOT TRUE
            THEN 'bad_distance' END,
        CASE WHEN (isfinite(fare_amount) AND fare_amount >= 0) IS NOT TRUE
            OR (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE THEN 'bad_amount' END,
        CASE WHEN (pulocationid IN (FROM known) AND dolocationid IN (FROM known)) IS NOT TRUE
            THEN 'unknown_location' END
    ) AS reasons
    FROM trips
)
SELECT * FROM checked WHERE reasons <> ''
