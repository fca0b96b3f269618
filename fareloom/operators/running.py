"""Running aggregates that stay parallel when the data is skewed towards one key or one hour."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    desc_nulls_first,
    get,
    isnotnull,
    lit,
    rand,
    sort_array,
    when,
)

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
RANGES_PER_TASK = 2
SAMPLES_PER_RANGE = 20


def sample_range_bounds(source_df: DataFrame, order_by: Column | str) -> Column:
    """Sample a sorted array of boundaries that split ``order_by`` into roughly equal-sized ranges.

    The bounds affect only the partitioning, never the result, so ``source_df`` can be a cheaper
    proxy for the rows being aggregated, such as the raw timestamp column.
    """
    spark = source_df.sparkSession
    sample_df = source_df.orderBy(rand(seed=0)).limit(
        _range_count(spark) * SAMPLES_PER_RANGE
    )
    sorted_values = sort_array(collect_list(order_by))
    bounds_df = sample_df.agg(
        F.filter(sorted_values, lambda _, i: i % SAMPLES_PER_RANGE == 0).alias("bounds")
    )
    return spark.createDataFrame(bounds_df.toArrow(), bounds_df.schema).scalar()


def with_range_id(rows: DataFrame, order_by: str, bounds: Column) -> DataFrame:
    """Add ``_range``, the number of ``bounds`` at or below ``order_by``, using binary search."""
    range_id = col("_range")
    rows = rows.withColumn("_range", lit(0))
    for bit in reversed(range(_range_count(rows.sparkSession).bit_length())):
        should_advance = get(bounds, range_id + (1 << bit) - 1) <= col(order_by)
        rows = rows.withColumn(
            "_range", range_id + when(should_advance, 1 << bit).otherwise(0)
        )
    return rows


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bounds: Column,
    *,
    descending: bool = False,
    summands: DataFrame | None = None,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Add ``preceding_<column>``, the column's aggregate over all preceding rows of the same key.

    ``aggregates`` maps column names to ``F.sum``, ``F.min`` or ``F.max``. ``order_by`` must be
    non-null and unique within a key.

    A plain window would sort all of a key's rows in one task. Instead, ``bounds`` (from
    ``sample_range_bounds``) split each key into ranges, and the rows are shuffled once, by key and
    range. Each range gets one extra carry-in row holding the aggregates of the preceding ranges.
    These are computed from ``summands`` if given, which can be any DataFrame that yields the same
    aggregates and is cheaper to rescan.
    """
    sort_order = desc_nulls_first if descending else asc_nulls_first
    ranged_df = with_range_id(rows, order_by, bounds)
    carry_source_df = (
        ranged_df if summands is None else with_range_id(summands, order_by, bounds)
    )

    def build_preceding_aggs(window: WindowSpec, prefix: str = "") -> dict[str, Column]:
        preceding_window = window.rowsBetween(*PRECEDING_ROWS_FRAME)
        return {
            prefix + name: agg_fn(name).over(preceding_window)
            for name, agg_fn in aggregates.items()
        }

    carry_in_df = (
        carry_source_df.groupBy(*keys, "_range")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(
            build_preceding_aggs(
                Window.partitionBy(*keys).orderBy(sort_order("_range"))
            )
        )
        .dropna("all", subset=list(aggregates))
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(sort_order(order_by))
    return (
        ranged_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(build_preceding_aggs(range_window, "preceding_"))
        .filter(isnotnull(order_by))
    )


def _range_count(spark: SparkSession) -> int:
    return RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
