"""Upsert trips from update messages that may be duplicated or arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from fareloom.functions.columns import alias_columns
from fareloom.functions.trips import TRIP_KEY
from fareloom.operators.joins import broadcast_if_small, null_safe_join
from fareloom.workspace import materialize

# When a trip has several updates, the one that sorts highest by these columns takes precedence.
PRECEDENCE_COLUMNS = ("received_at", "update_id")


def get_latest_updates(updates_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest update for each trip, plus ``aggregates`` over all of its updates.

    Uses an aggregation rather than a window so that each task shuffles only one row per trip.
    """
    payload_cols = [name for name in updates_df.columns if name.lower() not in TRIP_KEY]
    latest_update = max_by(struct(*payload_cols), struct(*PRECEDENCE_COLUMNS)).alias(
        "_winner"
    )
    return (
        updates_df.groupBy(*TRIP_KEY)
        .agg(latest_update, *alias_columns(aggregates))
        .select(*TRIP_KEY, "_winner.*", *aggregates)
        .select(*updates_df.columns, *aggregates)
    )


def apply_updates(trips_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update for each trip key, replacing all existing rows with that key.

    A trip is deleted if its latest update is a withdrawal. The result has the columns of
    ``trips_df``, which ``updates_df`` must also contain. Only the keys of the updates take part in
    the join, not their payloads.
    """
    required_cols = dict.fromkeys([*PRECEDENCE_COLUMNS, "withdrawn", *trips_df.columns])
    latest_df = materialize(get_latest_updates(updates_df.select(*required_cols)))
    unchanged_df = null_safe_join(
        trips_df, broadcast_if_small(latest_df.select(*TRIP_KEY)), TRIP_KEY, "left_anti"
    )
    return unchanged_df.unionByName(
        latest_df.filter(~col("withdrawn")).select(*trips_df.columns)
    )
