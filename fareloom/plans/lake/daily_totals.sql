WITH winners AS (
    SELECT *
    FROM trip_updates
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY received_at DESC, update_id DESC
    ) = 1
),
merged AS (
    SELECT t.tpep_pickup_datetime, t.total_amount, t.tip_amount
    FROM trips t
    ANTI JOIN winners w ON t.vendorid IS NOT DISTINCT FROM w.vendorid
        AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
        AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
        AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
        AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
    UNION ALL
    SELECT tpep_pickup_datetime, total_amount, tip_amount FROM winners WHERE NOT withdrawn
),
report AS (
    SELECT
        CAST(tpep_pickup_datetime AS DATE) AS trip_date,
        count(*) AS trip_count,
        TRY_CAST(sum(total_amount) AS DECIMAL(15, 2)) AS total_revenue,
        max(tip_amount) AS max_tip
    FROM merged
    GROUP BY trip_date
)
SELECT *, EXISTS (
    SELECT 1
    FROM trip_updates
    WHERE received_at >= '2024-06-01'
        AND CAST(tpep_pickup_datetime AS DATE) IS NOT DISTINCT FROM trip_date
) AS refreshed
FROM report
