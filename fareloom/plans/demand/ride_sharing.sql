WITH candidates AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    FROM trips
    WHERE passenger_count IN (1, 2)
        AND tpep_pickup_datetime IS NOT NULL
        AND pulocationid IS NOT NULL
        AND dolocationid IS NOT NULL
),
partnered AS (
    SELECT pulocationid, count(*) OVER (
        PARTITION BY pulocationid, dolocationid
        ORDER BY tpep_pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
    ) - 1 AS partners
    FROM candidates
)
SELECT
    pulocationid,
    count(*) AS candidate_count,
    count(*) FILTER (partners > 0) AS shareable_count,
    CAST(sum(partners) // 2 AS BIGINT) AS pair_count
FROM partnered
GROUP BY pulocationid
