"""Deduplicate and count the rows of a wide table, with a fixed number of distinct rows per task.

A plain groupBy partially aggregates each task's input in a hash table, which is large and saves
nothing when nearly all rows are distinct. This module repartitions first and aggregates afterwards.
Only the few rows duplicated often enough to skew a partition are aggregated before the shuffle.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from fareloom.operators.joins import broadcast_if_small
from fareloom.workspace import materialize

ROWS_PER_TASK = 250_000
SAMPLES_PER_TASK = 100


def count_duplicates(
    df: DataFrame,
    forerunner: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``, comparing all columns.

    A sample is used to estimate the partition count and detect hot keys. It affects only the
    partitioning, never the result, so it can be taken from ``forerunner``: an optional superset of
    ``df`` that is cheaper to read.
    """
    columns = df.columns
    row_count = count("*").alias("copies")
    row_hash = xxhash64(*columns)
    sample_fraction = min(SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample_df = (df if forerunner is None else forerunner).sample(
        sample_fraction, seed=0
    )
    task_load = (count("*") / (sample_fraction * rows_per_task)).alias("tasks")
    task_loads_df = materialize(
        sample_df.groupBy(row_hash.alias("_digest")).agg(task_load)
    )
    is_hot_key = col("tasks") >= 0.5
    estimated_tasks, has_hot_keys = task_loads_df.agg(
        F.sum("tasks"), F.max(is_hot_key)
    ).first()
    num_partitions = max(
        math.ceil(estimated_tasks or 0), df.sparkSession.sparkContext.defaultParallelism
    )

    def repartition_and_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.repartition(num_partitions, *columns)
            .groupBy(*columns)
            .agg(row_count)
        )

    if not has_hot_keys:
        return repartition_and_count(df)
    hot_keys_df = broadcast_if_small(task_loads_df.filter(is_hot_key).select("_digest"))
    join_condition = row_hash == col("_digest")
    rare_df, frequent_df = (
        df.join(hot_keys_df, join_condition, how) for how in ("left_anti", "left_semi")
    )
    return repartition_and_count(rare_df).union(
        frequent_df.groupBy(*columns).agg(row_count)
    )
