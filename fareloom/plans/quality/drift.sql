WITH cells AS (
    SELECT week_start, column_name, value
    FROM (
        SELECT
            CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start,
            CAST(COLUMNS(* EXCLUDE (
                tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
            )) AS DOUBLE)
        FROM trips
        WHERE tpep_pickup_datetime IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (week_start))))
),
shares AS (
    SELECT
        column_name,
        week_start,
        CASE
            WHEN column_name LIKE '%id' OR column_name IN ('passenger_count', 'payment_type') THEN value
            WHEN isfinite(value) THEN floor(8 * sign(value) * ln(1 + abs(value)))
            ELSE value
        END AS band,
        CAST(sum(count(*)) OVER (PARTITION BY column_name, week_start) AS BIGINT) AS row_count,
        count(*) / row_count AS share
    FROM cells
    GROUP BY column_name, week_start, band
),
weeks AS (SELECT DISTINCT week_start, row_count FROM shares)
SELECT
    this.column_name,
    this.week_start,
    this.row_count,
    weeks.row_count AS previous_row_count,
    CASE WHEN weeks.row_count > 0
        THEN 1 - sum(least(this.share, coalesce(previous.share, 0)))
    END AS shifted_share
FROM shares this
LEFT JOIN weeks ON weeks.week_start = this.week_start - 7
LEFT JOIN shares previous ON previous.week_start = this.week_start - 7
    AND previous.column_name = this.column_name
    AND previous.band IS NOT DISTINCT FROM this.band
GROUP BY this.column_name, this.week_start, this.row_count, weeks.row_count
