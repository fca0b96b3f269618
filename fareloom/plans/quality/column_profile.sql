WITH numbers AS (
    FROM (
        SELECT CAST(COLUMNS(
            * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag)
        ) AS DOUBLE)
        FROM trips
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
times AS (
    FROM (SELECT tpep_pickup_datetime, tpep_dropoff_datetime FROM trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT column_name, value AS number, NULL AS time, NULL AS text FROM numbers
    UNION ALL
    SELECT column_name, NULL, value, NULL FROM times
    UNION ALL
    SELECT 'store_and_fwd_flag', NULL, NULL, store_and_fwd_flag FROM trips
)
SELECT
    declared.column_name,
    count(cells.column_name) AS row_count,
    row_count - count(number) - count(time) - count(text) AS null_count,
    count(DISTINCT number) + count(DISTINCT time) + count(DISTINCT text) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    avg(number) FILTER (isfinite(number)) AS mean_number,
    min(time) AS min_time,
    max(time) AS max_time
FROM (DESCRIBE trips) declared
LEFT JOIN cells ON cells.column_name = declared.column_name
GROUP BY declared.column_name
