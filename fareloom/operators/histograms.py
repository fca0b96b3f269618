"""Compute value counts for multiple columns in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def value_counts(
    df: DataFrame,
    columns: Mapping[str, Column],
    value_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return (column_name, keys, value_col, count) rows for ``columns``, which must share a type.

    Each column's values are distributed across all tasks, and partial aggregation collapses a
    dominant value before the shuffle.
    """
    # Group by column index, which is cheaper to hash than the column name.
    indexed_cols = (
        column.alias(str(index)) for index, column in enumerate(columns.values())
    )
    column_name = lit(list(columns))[col("_number")].alias("column_name")
    return (
        df.select(*keys, *indexed_cols)
        .unpivot(list(keys), None, "_number", value_col)
        .groupBy(col("_number").cast("int").alias("_number"), *keys, value_col)
        .count()
        .select(column_name, *keys, value_col, "count")
    )
