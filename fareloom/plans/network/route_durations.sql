WITH sorted AS (
    SELECT
        pulocationid,
        dolocationid,
        count(*) AS trip_count,
        list_sort(list(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime))) AS seconds
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        AND (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 BETWEEN 60 AND 10800
    GROUP BY pulocationid, dolocationid
)
SELECT
    pulocationid,
    dolocationid,
    trip_count,
    seconds[(trip_count * 50 + 99) // 100] AS p50_seconds,
    seconds[(trip_count * 90 + 99) // 100] AS p90_seconds,
    seconds[(trip_count * 99 + 99) // 100] AS p99_seconds
FROM sorted
