WITH edition AS (
    SELECT fields[1] AS locationid, fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
    FROM (
        SELECT [
            nullif(trim(field, '"'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
        FROM zone_lines
        WHERE trim(line_text) <> ''
        QUALIFY line_no > min(line_no) OVER ()
    )
),
both_editions AS (
    SELECT locationid, borough, false AS is_new FROM zones
    UNION ALL
    SELECT locationid, borough, true FROM edition
)
SELECT
    borough,
    count(*) FILTER (NOT is_new) AS old_trip_count,
    count(*) FILTER (is_new) AS new_trip_count,
    TRY_CAST(sum(total_amount) FILTER (NOT is_new) AS DECIMAL(15, 2)) AS old_revenue,
    TRY_CAST(sum(total_amount) FILTER (is_new) AS DECIMAL(15, 2)) AS new_revenue
FROM trips
JOIN both_editions
    ON dolocationid = TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
GROUP BY borough
