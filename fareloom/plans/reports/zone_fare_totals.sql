SELECT
    zone,
    borough,
    sum(fare_amount) AS fare_sum,
    count(fare_amount) AS fare_count,
    avg(fare_amount) AS average_fare
FROM trips
JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY zone, borough
