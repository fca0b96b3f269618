WITH lookup AS (
    SELECT TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS id, borough
    FROM zones
),
timed AS (
    SELECT
        *,
        (SELECT max(borough) FROM lookup WHERE id = pulocationid) AS pickup_borough,
        (SELECT max(borough) FROM lookup WHERE id = dolocationid) AS dropoff_borough,
        CASE WHEN trip_distance > 0 AND trip_distance <= 200
            AND (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 BETWEEN 60 AND 10800
            THEN date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)
        END AS seconds,
        floor(seconds / trip_distance) AS pace
    FROM trips
),
judged AS (
    SELECT
        *,
        CASE WHEN count(pace) OVER route >= 10 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
            THEN quantile_disc(pace, 0.1) OVER route
            ELSE quantile_disc(pace, 0.1) OVER (PARTITION BY pickup_borough, dropoff_borough)
        END AS free_pace
    FROM timed
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT
    borough,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    count(seconds) AS trip_count,
    count(*) - count(seconds) AS unjudged_trips,
    sum(greatest(seconds - trip_distance * free_pace, 0)) FILTER (seconds IS NOT NULL) / 3600 AS hours_lost,
    hours_lost * 3600 / sum(seconds) AS lost_share
FROM judged
LEFT JOIN lookup ON pulocationid = id
GROUP BY borough, pickup_hour
