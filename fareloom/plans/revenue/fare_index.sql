WITH premiums AS (
    SELECT
        CAST(tpep_pickup_datetime AS DATE) AS trip_date,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes,
        ln(fare_amount)
            - avg(ln(fare_amount)) OVER (PARTITION BY floor(trip_distance * 4), floor(minutes)) AS premium
    FROM trips
    WHERE trip_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
        AND ratecodeid = 1 AND minutes BETWEEN 1 AND 180
        AND trip_distance > 0 AND trip_distance <= 200 AND fare_amount > 0 AND fare_amount <= 1000
),
steps AS (
    SELECT
        d.*,
        (SELECT avg(premium) FROM premiums p WHERE p.trip_date >= d.trip_date)
            - (SELECT avg(premium) FROM premiums p WHERE p.trip_date < d.trip_date) AS step,
        (SELECT count(*) FROM premiums p WHERE p.trip_date >= d.trip_date)
            * (SELECT count(*) FROM premiums p WHERE p.trip_date < d.trip_date) AS balance
    FROM (
        SELECT trip_date, count(*) AS trip_count, exp(avg(premium)) AS fare_index
        FROM premiums
        GROUP BY trip_date
    ) d
)
SELECT
    trip_date,
    trip_count,
    fare_index,
    exp(step) AS step_ratio,
    row_number() OVER (ORDER BY step * step * balance DESC NULLS LAST, trip_date) = 1
        AND (abs(step_ratio - 1) > 0.02) IS TRUE AS tariff_change
FROM steps
