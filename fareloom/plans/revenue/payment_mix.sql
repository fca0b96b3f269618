WITH pairs AS (
    SELECT
        *,
        payment_type = 1 AND fare_amount > 0 AND isfinite(fare_amount + tip_amount) AS rated
    FROM trips
    JOIN zones ON pulocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
)
SELECT
    borough,
    CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month,
    count(*) FILTER (payment_type = 0) AS app_trips,
    count(*) FILTER (payment_type = 1) AS card_trips,
    count(*) FILTER (payment_type = 2) AS cash_trips,
    count(*) FILTER (payment_type = 3) AS free_trips,
    count(*) FILTER (payment_type = 4) AS disputed_trips,
    count(*) FILTER (payment_type IS NULL OR payment_type NOT BETWEEN 0 AND 4) AS other_trips,
    sum(tip_amount) FILTER (rated) / sum(fare_amount) FILTER (rated) AS card_tip_rate
FROM pairs
GROUP BY borough, trip_month
