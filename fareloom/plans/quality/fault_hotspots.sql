WITH known AS (
    SELECT TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) FROM zones
),
checked AS (
    SELECT
        CAST(COLUMNS(['vendorid', 'payment_type', 'ratecodeid', 'pulocationid']) AS VARCHAR),
        CAST(CAST(tpep_pickup_datetime AS DATE) AS VARCHAR) AS trip_date,
        tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS missing_time,
        CAST(tpep_pickup_datetime AS DATE) NOT BETWEEN '2024-04-01' AND '2024-06-30' AS out_of_period,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6
            NOT BETWEEN 60 AND 10800 AS bad_duration,
        (trip_distance > 0 AND trip_distance <= 200) IS NOT TRUE AS bad_distance,
        (isfinite(fare_amount) AND fare_amount >= 0 AND isfinite(total_amount) AND total_amount >= 0)
            IS NOT TRUE AS bad_amount,
        (pulocationid IN (FROM known) AND dolocationid IN (FROM known)) IS NOT TRUE AS unknown_location
    FROM trips
),
segments AS (
    SELECT rule, attribute, value, count(*) AS trip_count, count(*) FILTER (broken) AS fault_count
    FROM checked
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (vendorid, payment_type, ratecodeid, pulocationid, trip_date)
    )
    UNPIVOT INCLUDE NULLS (
        broken FOR rule
        IN (missing_time, out_of_period, bad_duration, bad_distance, bad_amount, unknown_location)
    )
    GROUP BY rule, attribute, value
)
SELECT
    *,
    fault_count / sum(fault_count) OVER overall AS fault_share,
    fault_share * sum(trip_count) OVER overall / trip_count AS lift
FROM segments
WINDOW overall AS (PARTITION BY rule, attribute)
QUALIFY fault_count >= 5 AND lift >= 3
