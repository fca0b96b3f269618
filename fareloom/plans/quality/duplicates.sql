SELECT *, count(*) AS copies FROM trips GROUP BY ALL
