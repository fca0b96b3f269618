SELECT
    *,
    row_number() OVER newest_first - 1 AS later_versions,
    lag(received_at) OVER newest_first AS superseded_at
FROM (SELECT DISTINCT * FROM trip_updates)
WINDOW newest_first AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    ORDER BY received_at DESC, update_id DESC
)
