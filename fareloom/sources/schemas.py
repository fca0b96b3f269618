"""Table schemas and schema enforcement for inputs that are schemaless or subject to drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIP_SCHEMA = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("withdrawn", BooleanType()),
        *TRIP_SCHEMA,
    ]
)

ZONE_COLUMNS = ("locationid", "borough", "zone", "service_zone")
ZONE_SCHEMA = StructType([StructField(name, StringType()) for name in ZONE_COLUMNS])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(
        [
            *schema,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, rescued_data_column: str | None = None
) -> DataFrame:
    """Cast ``df`` to ``schema``, matching columns by name regardless of case and order.

    Missing columns become null and undeclared columns are dropped. An invalid or lossy cast, such
    as 2.7 passengers to an integer, fails the job rather than silently altering the value. If
    ``rescued_data_column`` is set, the value becomes null instead and is kept there as JSON.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns, rescued_values = [], []
    for field in schema:
        source_field = source_fields.get(field.name)
        original = df[source_field.name] if source_field else lit(None)
        value = original.try_cast(field.dataType)
        if source_field and source_field.dataType != field.dataType:
            is_valid = _is_valid_cast(original, value, source_field.dataType)
            error_message = concat(
                lit(f"{field.name} cannot hold "), original.cast("string")
            )
            value = when(is_valid, value).otherwise(
                None if rescued_data_column else raise_error(error_message)
            )
            rescued_values.append(when(~is_valid, original).alias(field.name))
        columns.append(value.alias(field.name))
    if rescued_data_column:
        columns.append(
            nullif(to_json(struct(*rescued_values)), lit("{}")).alias(
                rescued_data_column
            )
        )
    return df.select(*columns)


def _is_valid_cast(
    original: Column, converted: Column, original_type: DataType
) -> Column:
    if isinstance(original_type, NumericType):
        return converted.try_cast(original_type).eqNullSafe(original)
    return converted.isNotNull() | original.isNull()
