WITH plausible AS (
    SELECT
        pulocationid,
        ratecodeid,
        fare_amount AS fare,
        trip_distance AS miles,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
    FROM trips
    WHERE minutes BETWEEN 1 AND 180
        AND trip_distance > 0 AND trip_distance <= 200 AND fare_amount > 0 AND fare_amount <= 1000
),
tariffs AS (
    SELECT
        pulocationid,
        grouping(pulocationid) = 1 AS whole_city,
        var_pop(miles) * var_pop(minutes) - covar_pop(miles, minutes) ^ 2 AS determinant,
        (covar_pop(fare, miles) * var_pop(minutes)
            - covar_pop(fare, minutes) * covar_pop(miles, minutes)) / determinant AS per_mile,
        (covar_pop(fare, minutes) * var_pop(miles)
            - covar_pop(fare, miles) * covar_pop(miles, minutes)) / determinant AS per_minute,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
    FROM plausible
    WHERE ratecodeid = 1
    GROUP BY ROLLUP (pulocationid)
    HAVING (whole_city OR count(*) >= 30) AND determinant > 1e-12 * var_pop(miles) * var_pop(minutes)
        AND count(DISTINCT miles) > 1 AND count(DISTINCT minutes) > 1
),
compared AS (
    SELECT
        plausible.*,
        own.base_fare IS NULL AS on_city_tariff,
        coalesce(
            own.base_fare + own.per_mile * miles + own.per_minute * minutes,
            city.base_fare + city.per_mile * miles + city.per_minute * minutes
        ) AS meter_fare
    FROM plausible
    LEFT JOIN tariffs own ON own.pulocationid = plausible.pulocationid
    LEFT JOIN tariffs city ON city.whole_city
    WHERE ratecodeid <> 1
)
SELECT
    borough,
    ratecodeid,
    count(*) AS trip_count,
    count(*) FILTER (on_city_tariff) AS city_tariff_trips,
    avg(fare) AS average_fare,
    avg(meter_fare) AS average_meter_fare,
    avg(CAST(fare > meter_fare AS INTEGER)) AS dearer_share
FROM compared
LEFT JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY borough, ratecodeid
