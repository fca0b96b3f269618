WITH metered AS (
    SELECT
        pulocationid,
        fare_amount AS fare,
        trip_distance AS miles,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
    FROM trips
    WHERE pulocationid IS NOT NULL AND ratecodeid = 1 AND minutes BETWEEN 1 AND 180
        AND trip_distance > 0 AND trip_distance <= 200 AND fare_amount > 0 AND fare_amount <= 1000
),
fits AS (
    SELECT
        pulocationid,
        count(*) AS trip_count,
        var_pop(miles) * var_pop(minutes) - covar_pop(miles, minutes) ^ 2 AS determinant,
        determinant > 1e-12 * var_pop(miles) * var_pop(minutes)
            AND count(DISTINCT miles) > 1 AND count(DISTINCT minutes) > 1 AS solvable,
        CASE WHEN solvable THEN (covar_pop(fare, miles) * var_pop(minutes)
            - covar_pop(fare, minutes) * covar_pop(miles, minutes)) / determinant END AS per_mile,
        CASE WHEN solvable THEN (covar_pop(fare, minutes) * var_pop(miles)
            - covar_pop(fare, miles) * covar_pop(miles, minutes)) / determinant END AS per_minute,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
    FROM metered
    GROUP BY pulocationid
    HAVING trip_count >= 30
)
SELECT
    pulocationid,
    trip_count,
    base_fare,
    per_mile,
    per_minute,
    sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ^ 2)) AS rmse
FROM fits
JOIN metered USING (pulocationid)
GROUP BY ALL
