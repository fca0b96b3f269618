WITH rides AS (
    SELECT DISTINCT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
        CAST(tpep_pickup_datetime AS DATE) AS day,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
    FROM trips
),
hourly AS (
    SELECT *, count(*) OVER (PARTITION BY pulocationid, dolocationid, day, hour) >= 5 AS by_hour
    FROM rides
),
daily AS (
    SELECT *, count(*) OVER (PARTITION BY pulocationid, dolocationid, day, by_hour) >= 5 AS by_day
    FROM hourly
),
monthly AS (
    SELECT *, count(*) OVER (PARTITION BY pulocationid, dolocationid, month, by_day) >= 5 AS by_route
    FROM daily
),
origins AS (
    SELECT *, count(*) OVER (PARTITION BY pulocationid, month, by_route) >= 5 AS by_origin
    FROM monthly
)
SELECT
    CASE
        WHEN by_hour THEN 'route_hour'
        WHEN by_day THEN 'route_day'
        WHEN by_route THEN 'route_month'
        WHEN by_origin THEN 'origin_month'
        ELSE 'rest'
    END AS grain,
    CASE WHEN by_origin THEN pulocationid END AS pulocationid,
    CASE WHEN by_route THEN dolocationid END AS dolocationid,
    CASE WHEN by_origin THEN month END AS trip_month,
    CASE WHEN by_day THEN day END AS trip_date,
    CASE WHEN by_hour THEN hour END AS pickup_hour,
    count(*) AS trip_count
FROM origins
GROUP BY ALL
