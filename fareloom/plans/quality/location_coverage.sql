WITH sides AS (
    SELECT 'pickup' AS side, pulocationid AS location_id, total_amount FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, total_amount FROM trips
),
in_use AS (
    SELECT
        side,
        location_id,
        (
            SELECT count(*)
            FROM zones
            WHERE location_id
                = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
        ) AS zone_rows,
        count(*) AS trip_count,
        TRY_CAST(sum(total_amount) AS DECIMAL(15, 2)) AS total_revenue
    FROM sides
    GROUP BY side, location_id
)
SELECT * FROM in_use WHERE zone_rows <> 1
