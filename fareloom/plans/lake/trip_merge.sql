WITH winners AS (
    SELECT *
    FROM trip_updates
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT t.*, CAST(NULL AS BIGINT) AS update_id
FROM trips t
ANTI JOIN winners w ON t.vendorid IS NOT DISTINCT FROM w.vendorid
    AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
    AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
    AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
    AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, withdrawn) FROM winners WHERE NOT withdrawn
