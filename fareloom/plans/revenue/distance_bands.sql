SELECT
    CAST(least(floor(trip_distance), 30) AS INTEGER) AS distance_band,
    count(*) AS trip_count,
    sum(count(*)) OVER (ORDER BY distance_band) / sum(count(*)) OVER () AS cumulative_share,
    avg(fare_amount) AS average_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
    avg(tip_amount) FILTER (payment_type = 1 AND isfinite(tip_amount)) AS average_card_tip
FROM trips
WHERE trip_distance > 0 AND trip_distance <= 200 AND isfinite(fare_amount) AND fare_amount > 0
GROUP BY distance_band
