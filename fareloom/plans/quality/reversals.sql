SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount > 0) AS charge_count,
    count(*) FILTER (total_amount < 0) AS reversal_count,
    greatest(reversal_count - charge_count, 0) AS unmatched_reversals
FROM trips
WHERE isfinite(total_amount) AND total_amount <> 0
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount
HAVING reversal_count > 0
