"""Skew-resistant sorting and top-k selection that never send a whole group or tie to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from fareloom.operators.joins import join_back


def sort_with_salt(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Sort globally, adding a salt so that rows with equal ``sort_keys`` can span partitions.

    The salt is the input partition id, which splits even large sets of identical rows and is stable
    across task retries.
    """
    return (
        df.withColumn("_tie", spark_partition_id())
        .orderBy(*sort_keys, "_tie")
        .drop("_tie")
    )


def top_n_with_row_number(df: DataFrame, sort_key: Column, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``row_no``.

    Ties are broken on all columns, so the result is deterministic.
    """
    total_order = [sort_key, *df.columns]
    top_df = df.orderBy(*total_order).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*total_order)).alias("row_no"), "*"
    )


def filter_group_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows that have the maximum non-null ``value_col`` in their group.

    Only one maximum per group and task is shuffled; the rows themselves are filtered map-side.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    max_df = non_null_df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return join_back(non_null_df, max_df, [*keys, value_col], "left_semi")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked in the top ``k`` of their group by descending value, including ties.

    Ranks are computed from the counts per distinct value and then joined back to the rows. Each
    task emits only its ``k`` highest values per group.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    preceding_count = F.sum("_rows").over(rank_window) - col("_rows")
    ranks_df = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_place", row_number().over(rank_window))
        .filter(col("_place") <= k)
        .withColumn(rank_col, preceding_count + 1)
        .filter(col(rank_col) <= k)
        .select(*keys, value_col, col(rank_col).cast("int"))
    )
    return join_back(df, ranks_df, [*keys, value_col])
