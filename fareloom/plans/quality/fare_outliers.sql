SELECT
    *,
    count(*) OVER route AS route_trip_count,
    quantile_disc(fare_amount, 0.5) OVER route AS route_median_fare,
    CASE
        WHEN fare_amount > 2 * route_median_fare THEN 'high'
        WHEN fare_amount < route_median_fare / 2 THEN 'low'
    END AS verdict
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trip_count >= 5 AND verdict IS NOT NULL
