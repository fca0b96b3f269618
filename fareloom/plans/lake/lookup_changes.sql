WITH edition AS (
    SELECT fields[1] AS locationid, fields[2] AS borough, fields[3] AS zone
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
    SELECT locationid, borough, zone, false AS is_new FROM zones
    UNION ALL
    SELECT locationid, borough, zone, true FROM edition
),
changes AS (
    SELECT
        TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS location_id,
        CASE
            WHEN bool_and(is_new) THEN 'added'
            WHEN bool_and(NOT is_new) THEN 'retired'
            WHEN list_sort(list(DISTINCT borough) FILTER (is_new))
                IS DISTINCT FROM list_sort(list(DISTINCT borough) FILTER (NOT is_new)) THEN 'moved'
            WHEN list_sort(list(DISTINCT zone) FILTER (is_new))
                IS DISTINCT FROM list_sort(list(DISTINCT zone) FILTER (NOT is_new)) THEN 'renamed'
        END AS change
    FROM both_editions
    GROUP BY location_id
)
SELECT
    location_id,
    change,
    (SELECT count(*) FROM trips WHERE pulocationid = location_id) AS pickups,
    (SELECT count(*) FROM trips WHERE dolocationid = location_id) AS dropoffs
FROM changes
WHERE location_id IS NOT NULL AND change IS NOT NULL
