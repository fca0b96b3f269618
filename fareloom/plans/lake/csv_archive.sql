WITH lines AS (
    SELECT
        line_id,
        file_name,
        string_split(line_text, ',') AS fields,
        string_split(lower(first_value(line_text) OVER file), ',') AS header
    FROM trip_lines
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1 AND line_text <> ''
),
cells AS (
    SELECT
        line_id,
        trim(unnest(header), ' ') AS name,
        nullif(trim(unnest(fields), ' '), '') AS text,
        generate_subscripts(header, 1) AS place
    FROM lines
    WHERE len(fields) = len(header)
),
first_cells AS (
    SELECT * FROM cells QUALIFY place = min(place) OVER (PARTITION BY line_id, name)
),
checked AS (
    SELECT
        line_id,
        map_from_entries(list((name, text))) AS texts,
        bool_and(text IS NULL OR CASE
            WHEN name IN ('vendorid', 'pulocationid', 'dolocationid')
                THEN text SIMILAR TO '[+-]?\d+' AND TRY_CAST(text AS INTEGER) IS NOT NULL
            WHEN name IN ('passenger_count', 'ratecodeid', 'payment_type')
                THEN text SIMILAR TO '[+-]?\d+' AND TRY_CAST(text AS BIGINT) IS NOT NULL
            WHEN name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
                THEN text >= '0001' AND text IS NOT DISTINCT FROM
                    strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            WHEN name IN (
                'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'
            ) THEN text SIMILAR TO '[+-]?\d+(\.\d+)?' AND isfinite(TRY_CAST(text AS DOUBLE))
            ELSE true
        END) AS fits
    FROM first_cells
    GROUP BY line_id
),
judged AS (
    SELECT
        line_id,
        file_name,
        CASE WHEN fits THEN 'ok' WHEN NOT fits THEN 'bad_value' ELSE 'field_count' END AS status,
        CASE WHEN fits THEN texts END AS field
    FROM lines
    LEFT JOIN checked USING (line_id)
)
SELECT
    line_id,
    file_name,
    status,
    CAST(field['vendorid'] AS INTEGER) AS vendorid,
    CAST(field['tpep_pickup_datetime'] AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(field['tpep_dropoff_datetime'] AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(field['passenger_count'] AS BIGINT) AS passenger_count,
    CAST(field['trip_distance'] AS DOUBLE) AS trip_distance,
    CAST(field['ratecodeid'] AS BIGINT) AS ratecodeid,
    CAST(field['store_and_fwd_flag'] AS VARCHAR) AS store_and_fwd_flag,
    CAST(field['pulocationid'] AS INTEGER) AS pulocationid,
    CAST(field['dolocationid'] AS INTEGER) AS dolocationid,
    CAST(field['payment_type'] AS BIGINT) AS payment_type,
    CAST(field['fare_amount'] AS DOUBLE) AS fare_amount,
    CAST(field['extra'] AS DOUBLE) AS extra,
    CAST(field['mta_tax'] AS DOUBLE) AS mta_tax,
    CAST(field['tip_amount'] AS DOUBLE) AS tip_amount,
    CAST(field['tolls_amount'] AS DOUBLE) AS tolls_amount,
    CAST(field['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
    CAST(field['total_amount'] AS DOUBLE) AS total_amount,
    CAST(field['congestion_surcharge'] AS DOUBLE) AS congestion_surcharge,
    CAST(field['airport_fee'] AS DOUBLE) AS airport_fee
FROM judged
