SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    TRY_CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(15, 2)) AS fare_amount,
    TRY_CAST(CAST(extra AS VARCHAR) AS DECIMAL(15, 2)) AS extra,
    TRY_CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(15, 2)) AS mta_tax,
    TRY_CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(15, 2)) AS tip_amount,
    TRY_CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(15, 2)) AS tolls_amount,
    TRY_CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(15, 2)) AS improvement_surcharge,
    TRY_CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(15, 2)) AS congestion_surcharge,
    TRY_CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(15, 2)) AS airport_fee,
    TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(15, 2)) AS total_amount
FROM trips
