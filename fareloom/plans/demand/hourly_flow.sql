WITH stops AS (
    SELECT pulocationid AS location_id, tpep_pickup_datetime AS stopped_at, true AS is_pickup
    FROM trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, false FROM trips
),
hourly AS (
    SELECT
        location_id,
        date_trunc('hour', stopped_at) AS hour_start,
        count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS dropoffs,
        dropoffs - pickups AS net_inflow
    FROM stops
    WHERE location_id IS NOT NULL AND stopped_at IS NOT NULL
    GROUP BY location_id, hour_start
)
SELECT *, CAST(sum(net_inflow) OVER same_day AS BIGINT) AS net_since_midnight
FROM hourly
WINDOW same_day AS (PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start)
