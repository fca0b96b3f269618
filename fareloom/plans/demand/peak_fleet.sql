WITH spans AS (
    SELECT tpep_pickup_datetime AS opens, tpep_dropoff_datetime AS closes
    FROM trips
    WHERE (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 BETWEEN 60 AND 10800
),
changes AS (
    SELECT opens AS instant, 1 AS change FROM spans
    UNION ALL
    SELECT closes, -1 FROM spans
    UNION ALL
    SELECT date_trunc('day', closes), 0 FROM spans
),
levels AS (
    SELECT instant, CAST(sum(sum(change)) OVER (ORDER BY instant) AS BIGINT) AS under_way
    FROM changes
    GROUP BY instant
)
SELECT CAST(instant AS DATE) AS trip_date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
