"""Exact per-group percentiles that never collect a group's values into a single task.

Percentile p is the smallest value that is greater than or equal to at least p percent of the
group's rows. Spark's built-in exact percentile holds all of a group's values in one task's memory;
here each task processes a histogram of bounded size instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, rint, when

from fareloom.functions.numeric import clamp, integer_divide
from fareloom.operators.joins import broadcast_if_small, null_safe_join
from fareloom.workspace import materialize

HISTOGRAM_BINS = 100_000


def discrete_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and ``p<percent>`` per group for a low-cardinality column."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_sum = F.sum("count")
    totals = {
        "_reached": count_sum.over(cumulative_window),
        "row_count": count_sum.over(group_window),
    }
    histogram_df = df.groupBy(*keys, value_col).count().withColumns(totals)
    percentile_aggs = (
        F.min(
            when(col("_reached") >= _percentile_position(lit(p)), col(value_col))
        ).alias(f"p{p}")
        for p in percents
    )
    return histogram_df.groupBy(*keys, "row_count").agg(*percentile_aggs)


def continuous_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    step: float,
    weight: str | None = None,
    cells: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return ``row_count`` and ``p<percent>`` per group for a column of finite doubles.

    Values are counted in bins of width ``step``, with up to ``cells`` bins on each side of zero.
    One pass is enough if a percentile's bin contains a single distinct value, as it does for
    multiples of ``step``. Otherwise the bin is subdivided and recounted until it does. ``weight``
    names an optional column holding the number of rows that each row represents.
    """
    value = col(value_col)
    bin_aggs = (
        F.sum(weight or lit(1)).alias("_rows"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    by_bin = df.groupBy(*keys, clamp(rint(value / step), -cells, cells).alias("_cell"))
    target_bins_df = _find_percentile_bins(
        _with_preceding_count(by_bin.agg(*bin_aggs), keys)
        .withColumn("row_count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("_percent", explode(lit(list(percents))))
        .withColumn("_position", _percentile_position(col("_percent")))
    )

    is_resolved = col("_low") == col("_high")
    sub_bin = floor((value - col("_low")) / (col("_high") - col("_low")) * cells)
    while not target_bins_df.filter(~is_resolved).isEmpty():
        sub_bins_df = (
            null_safe_join(
                df, broadcast_if_small(target_bins_df.filter(~is_resolved)), keys
            )
            .filter(value.between(col("_low"), col("_high")))
            .groupBy(
                *keys, "row_count", "_percent", "_position", sub_bin.alias("_cell")
            )
            .agg(*bin_aggs)
        )
        refined_df = _find_percentile_bins(
            _with_preceding_count(sub_bins_df, [*keys, "_percent"])
        )
        target_bins_df = target_bins_df.filter(is_resolved).unionByName(refined_df)

    percentile_aggs = (
        F.max(when(col("_percent") == p, col("_low"))).alias(f"p{p}") for p in percents
    )
    return target_bins_df.groupBy(*keys, "row_count").agg(*percentile_aggs)


def _percentile_position(percent: Column) -> Column:
    """Return the percentile's 1-based rank within its group, using exact integer arithmetic."""
    return integer_divide(col("row_count") * percent + 99, 100)


def _with_preceding_count(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_cell"))
    return histogram_df.withColumn("_below", cumulative_count - col("_rows"))


def _find_percentile_bins(histogram_df: DataFrame) -> DataFrame:
    """Materialize the bin containing each target position, making the position relative to it."""
    relative_df = histogram_df.withColumn("_position", col("_position") - col("_below"))
    target_bins_df = relative_df.filter(col("_position").between(1, col("_rows")))
    return materialize(target_bins_df.drop("_cell", "_rows", "_below"))
