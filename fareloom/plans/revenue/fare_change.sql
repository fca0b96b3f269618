WITH monthly AS (
    SELECT
        zone,
        borough,
        CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month,
        count(*) AS trip_count,
        avg(fare_amount) AS average_fare
    FROM trips
    JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
    GROUP BY zone, borough, trip_month
)
SELECT
    this.*,
    previous.average_fare AS previous_average_fare,
    this.average_fare / previous.average_fare AS fare_ratio
FROM monthly this
LEFT JOIN monthly previous
    ON previous.zone IS NOT DISTINCT FROM this.zone
    AND previous.borough IS NOT DISTINCT FROM this.borough
    AND previous.trip_month + INTERVAL 1 MONTH = this.trip_month
