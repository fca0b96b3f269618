WITH itemised AS (
    SELECT *, [
        fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, airport_fee
    ] AS items
    FROM trips
),
gaps AS (
    SELECT *, abs(total_amount - coalesce(list_sum(items), 0)) AS gap
    FROM itemised
    WHERE isfinite(total_amount) AND len([item FOR item IN items IF NOT isfinite(item)]) = 0
)
SELECT
    vendorid,
    CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month,
    count(*) AS trip_count,
    count(*) FILTER (gap > 0.005) AS mismatch_count,
    TRY_CAST(coalesce(sum(gap) FILTER (gap > 0.005), 0) AS DECIMAL(15, 2)) AS gap_sum,
    TRY_CAST(coalesce(max(gap) FILTER (gap > 0.005), 0) AS DECIMAL(15, 2)) AS max_gap
FROM gaps
GROUP BY vendorid, trip_month
