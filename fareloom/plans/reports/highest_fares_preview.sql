SELECT
    CAST(row_number() OVER (
        ORDER BY avg(fare_amount) DESC NULLS LAST, zone NULLS FIRST, borough NULLS FIRST
    ) AS INTEGER) AS row_no,
    zone,
    borough,
    avg(fare_amount) AS average_fare
FROM trips
JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY zone, borough
QUALIFY row_no <= 50
