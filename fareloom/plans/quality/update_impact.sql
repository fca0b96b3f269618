WITH winners AS (
    SELECT *
    FROM trip_updates
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY received_at DESC, update_id DESC
    ) = 1
),
compared AS (
    SELECT
        w.update_id,
        w.vendorid,
        w.withdrawn,
        CASE WHEN NOT w.withdrawn AND isfinite(w.total_amount) THEN w.total_amount END AS new_total,
        count(t.present) AS stored_rows,
        sum(t.total_amount) FILTER (isfinite(t.total_amount)) AS old_total
    FROM winners w
    LEFT JOIN (SELECT *, true AS present FROM trips) t
        ON t.vendorid IS NOT DISTINCT FROM w.vendorid
        AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
        AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
        AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
        AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
    GROUP BY ALL
)
SELECT
    vendorid,
    CASE
        WHEN stored_rows > 0 THEN if(withdrawn, 'withdrawn', 'corrected')
        ELSE if(withdrawn, 'ignored', 'added')
    END AS effect,
    count(*) AS trip_count,
    CAST(sum(stored_rows) AS BIGINT) AS replaced_rows,
    TRY_CAST(coalesce(sum(old_total), 0) AS DECIMAL(15, 2)) AS revenue_before,
    TRY_CAST(coalesce(sum(new_total), 0) AS DECIMAL(15, 2)) AS revenue_after
FROM compared
GROUP BY vendorid, effect
