"""Profile each column of a dataset: null count, exact distinct count, range and mean."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, isnull, lit, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from fareloom.functions.numeric import finite_or_null
from fareloom.operators.histograms import value_counts
from fareloom.sources.tables import Source, read_trips

# Each value is stored in the value column that can represent its type losslessly.
VALUE_COLUMN_TYPES = {
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, all derived from its value counts."""
    is_null = reduce(and_, map(isnull, VALUE_COLUMN_TYPES))
    numeric_value = coalesce(col("whole").cast("double"), finite_or_null("real"))
    numeric_count = F.sum(when(numeric_value.isNotNull(), col("count")))
    return (
        _typed_value_counts(df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            (F.sum(numeric_value * col("count")) / numeric_count).alias("mean_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return profile_columns(read_trips(spark, source))


def _typed_value_counts(df: DataFrame) -> DataFrame:
    """Return (column_name, value columns, count) rows, each value in the column for its type."""
    # A zero-count placeholder row keeps each column in the profile even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([name.lower() for name in df.columns])).alias("column_name"),
        *(
            lit(None).cast(value_type).alias(value_column)
            for value_column, value_type in VALUE_COLUMN_TYPES.items()
        ),
        lit(0).alias("count"),
    )
    count_dfs = [placeholders]
    for value_column, value_type in VALUE_COLUMN_TYPES.items():
        matching_columns = {
            field.name.lower(): df[field.name].cast(value_type)
            for field in df.schema
            if _value_column_for(field.dataType) == value_column
        }
        if matching_columns:
            count_dfs.append(value_counts(df, matching_columns, value_column))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)


def _value_column_for(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, FractionalType):
        return "real"
    return "time" if isinstance(data_type, TimestampNTZType | TimestampType) else "text"
