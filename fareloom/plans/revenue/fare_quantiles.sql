WITH sorted AS (
    SELECT zone, borough, count(*) AS fare_count, list(fare_amount ORDER BY fare_amount) AS fares
    FROM trips
    JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    WHERE isfinite(fare_amount)
    GROUP BY zone, borough
)
SELECT
    zone,
    borough,
    fare_count,
    fares[(fare_count * 50 + 99) // 100] AS p50_fare,
    fares[(fare_count * 90 + 99) // 100] AS p90_fare,
    fares[(fare_count * 99 + 99) // 100] AS p99_fare
FROM sorted
