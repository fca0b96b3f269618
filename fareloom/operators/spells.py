"""Sessionization: group consecutive events that are separated by at most a given gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fareloom.functions import clock
from fareloom.functions.columns import alias_columns


def build_partial_sessions(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events to (keys, first_pickup, last_pickup, trip_count) for ``merge_sessions``.

    Events in the same time bucket of width ``gap_seconds`` always belong to the same session, so a
    key has at most one partial session per bucket, regardless of its event volume.
    """
    bucketed_df = events_df.withColumn(
        "_slot", clock.slot_start(col(time_col), gap_seconds)
    )
    partial_sessions_df = bucketed_df.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("first_pickup"),
        F.max(time_col).alias("last_pickup"),
        count("*").alias("trip_count"),
    )
    return partial_sessions_df.drop("_slot")


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap_seconds: int, **aggregates: Column
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_seconds`` apart.

    ``aggregates`` are computed over the input rows of each merged session.
    """
    window = Window.partitionBy(*keys).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_pickup") - previous_end > clock.interval_seconds(
        gap_seconds
    )
    return (
        sessions_df.withColumn("_starts_anew", is_new_session)
        .withColumn("_spell", count_if("_starts_anew").over(window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            *alias_columns(aggregates),
        )
        .drop("_spell")
    )
