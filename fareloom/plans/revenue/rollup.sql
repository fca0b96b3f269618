WITH pairs AS (
    SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month
    FROM trips
    JOIN zones ON dolocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
)
SELECT
    CASE grouping(trip_month, borough, zone)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all'
    END AS grain,
    trip_month,
    borough,
    zone,
    count(*) AS trip_count,
    TRY_CAST(sum(total_amount) AS DECIMAL(15, 2)) AS total_revenue
FROM pairs
GROUP BY ROLLUP (trip_month, borough, zone)
HAVING count(*) > 0
