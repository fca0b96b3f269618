WITH daily AS (
    SELECT
        borough,
        CAST(tpep_pickup_datetime AS DATE) AS trip_date,
        count(*) AS trips,
        sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
    FROM trips
    JOIN zones ON dolocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    WHERE trip_date BETWEEN '2024-04-01' AND '2024-06-30'
    GROUP BY borough, trip_date
),
calendar AS (
    SELECT borough, DATE '2024-04-01' + CAST(unnest(range(91)) AS INTEGER) AS trip_date
    FROM (SELECT DISTINCT borough FROM daily)
),
filled AS (
    SELECT c.*, coalesce(d.trips, 0) AS trip_count, coalesce(d.revenue, 0) AS revenue
    FROM calendar c
    LEFT JOIN daily d ON d.borough IS NOT DISTINCT FROM c.borough AND d.trip_date = c.trip_date
)
SELECT
    borough,
    trip_date,
    trip_count,
    TRY_CAST(revenue AS DECIMAL(15, 2)) AS total_revenue,
    TRY_CAST(sum(revenue) OVER seven_days AS DECIMAL(15, 2)) AS revenue_7d,
    TRY_CAST(sum(revenue) OVER this_month AS DECIMAL(15, 2)) AS revenue_month_to_date
FROM filled
WINDOW
    seven_days AS (PARTITION BY borough ORDER BY trip_date ROWS 6 PRECEDING),
    this_month AS (PARTITION BY borough, month(trip_date) ORDER BY trip_date)
