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
)
SELECT *, TRY_CAST(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS location_key
FROM edition
