WITH long_trips AS (
    SELECT *, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_minutes
    FROM trips
    WHERE passenger_count > 2 AND trip_distance > 5
),
longest AS (
    SELECT * FROM long_trips ORDER BY duration_minutes DESC NULLS LAST, COLUMNS(*) NULLS FIRST LIMIT 20
)
SELECT CAST(row_number() OVER () AS INTEGER) AS row_no, *
FROM longest
