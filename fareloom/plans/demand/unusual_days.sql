WITH daily AS (
    SELECT pulocationid, CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS pickups
    FROM trips
    WHERE pulocationid IS NOT NULL AND trip_date BETWEEN '2024-04-01' AND '2024-06-30'
    GROUP BY pulocationid, trip_date
),
calendar AS (
    SELECT pulocationid, DATE '2024-04-01' + CAST(unnest(range(91)) AS INTEGER) AS trip_date
    FROM (SELECT DISTINCT pulocationid FROM daily)
),
filled AS (
    SELECT pulocationid, trip_date, coalesce(pickups, 0) AS pickups
    FROM calendar
    LEFT JOIN daily USING (pulocationid, trip_date)
)
SELECT
    *,
    quantile_disc(pickups, 0.5) OVER (PARTITION BY pulocationid, isodow(trip_date)) AS usual_pickups,
    CASE
        WHEN pickups >= 2 * usual_pickups THEN 'spike'
        WHEN 2 * pickups <= usual_pickups THEN 'dip'
    END AS verdict
FROM filled
QUALIFY abs(pickups - usual_pickups) >= 5 AND verdict IS NOT NULL
