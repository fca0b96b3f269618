SELECT 'LongTrips' AS job, 'q1_long_trips.parquet' AS output_name, count(*) AS row_count
FROM trips
WHERE passenger_count > 2 AND trip_distance > 5
UNION ALL
SELECT 'AvgFareByZone', 'q2_avg_fare_by_zone.parquet', count(DISTINCT [zone, borough])
FROM trips
JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
UNION ALL
SELECT 'AmountsPerBorough', 'q3_revenue_by_borough.parquet', count(DISTINCT [borough])
FROM trips
JOIN zones ON dolocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
UNION ALL
SELECT 'MaxTipPerDay', 'q4_max_tip_per_day.parquet', count(DISTINCT [CAST(tpep_pickup_datetime AS DATE)])
FROM trips
