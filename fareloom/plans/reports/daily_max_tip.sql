SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, max(tip_amount) AS max_tip
FROM trips
GROUP BY trip_date
