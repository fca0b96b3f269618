SELECT borough, TRY_CAST(sum(total_amount) AS DECIMAL(15, 2)) AS total_revenue, count(*) AS trip_count
FROM trips
JOIN zones ON dolocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY borough
