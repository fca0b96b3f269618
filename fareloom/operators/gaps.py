"""Fill gaps in time series so that every day or hour has a row, even if it has no data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)


def fill_gaps(
    totals_df: DataFrame, keys: Sequence[str], axis_col: str, axis_values: Column
) -> DataFrame:
    """Return a row per group and element of the ``axis_values`` array, filling missing data with 0.

    ``totals_df`` must have at most one row per group and ``axis_col`` value, which bounds the size
    of each group.
    """
    measure_cols = [name for name in totals_df.columns if name not in (*keys, axis_col)]
    series_map = map_from_entries(collect_list(struct(axis_col, struct(*measure_cols))))
    measures = try_element_at("_series", col(axis_col))
    return (
        totals_df.groupBy(*keys)
        .agg(series_map.alias("_series"))
        .withColumn(axis_col, explode(axis_values))
        .select(
            *keys,
            axis_col,
            *(coalesce(measures[name], lit(0)).alias(name) for name in measure_cols)
        )
    )
