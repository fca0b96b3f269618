WITH long_trips AS (
    SELECT date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS measure
    FROM trips
    WHERE passenger_count > 2 AND trip_distance > 5
),
zone_fares AS (
    SELECT avg(fare_amount) AS measure
    FROM trips
    JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    GROUP BY zone, borough
),
borough_revenue AS (
    SELECT TRY_CAST(sum(total_amount) AS DECIMAL(15, 2)) AS measure
    FROM trips
    JOIN zones ON dolocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    GROUP BY borough
),
max_tips AS (
    SELECT max(tip_amount) AS measure FROM trips GROUP BY CAST(tpep_pickup_datetime AS DATE)
)
SELECT 'q1_long_trips' AS report, count(*) AS row_count, CAST(sum(measure) AS DOUBLE) AS measure_sum
FROM long_trips
UNION ALL
SELECT 'q2_avg_fare_by_zone', count(*), sum(measure) FROM zone_fares
UNION ALL
SELECT 'q3_revenue_by_borough', count(*), sum(measure) FROM borough_revenue
UNION ALL
SELECT 'q4_max_tip_per_day', count(*), sum(measure) FROM max_tips
