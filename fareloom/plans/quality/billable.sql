SELECT * EXCLUDE (is_reversal)
FROM (SELECT DISTINCT *, (total_amount < 0 AND isfinite(total_amount)) IS TRUE AS is_reversal FROM trips)
WINDOW same_amount AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        abs(total_amount)
)
QUALIFY NOT is_reversal AND count(*) FILTER (is_reversal) OVER same_amount < row_number() OVER (
    same_amount
    ORDER BY is_reversal, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
        ratecodeid NULLS FIRST, store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST,
        fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
        tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
        congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST
)
