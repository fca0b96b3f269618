"""Merge late-arriving trips, corrections and deletes into a stored trip table."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from fareloom.functions.clock import is_on_days
from fareloom.functions.trips import PICKUP_TIME, trip_date
from fareloom.operators.upsert import apply_updates
from fareloom.sinks.dated_table import DatePartitionedTable, Partitions
from fareloom.sinks.results import resolve_result_location
from fareloom.sinks.update_log import (
    append_new_messages,
    deduplicate_messages,
    update_log_table,
)
from fareloom.sources.day_folders import DAY_PARTITION_COLUMN
from fareloom.sources.schemas import (
    TRIP_SCHEMA,
    UPDATE_SCHEMA,
    conform_to_schema,
    extend_schema,
)
from fareloom.sources.tables import Source, read_trips, read_updates
from fareloom.storage import join_path

OUTPUT_NAME = "current_trips.parquet"
STORED_SCHEMA = extend_schema(TRIP_SCHEMA, update_id=LongType())

# Kept inside the table directory so that reinitializing the table also clears the update log.
LOG_FOLDER = "_merged/updates"

# The trip keys of this many messages fit within the default broadcast threshold.
MESSAGES_PER_BATCH = 1_000_000


def trip_table(spark: SparkSession, location: str) -> DatePartitionedTable:
    """Return the trip table. Pickup time is part of the trip key, so rows never change partition."""
    return DatePartitionedTable(
        spark,
        location,
        STORED_SCHEMA,
        PICKUP_TIME,
        "day",
        folder_name=DAY_PARTITION_COLUMN,
    )


def initialize_trip_table(table: DatePartitionedTable, trips: DataFrame) -> None:
    """Overwrite the table with ``trips``, which have no ``update_id`` yet."""
    table.replace(conform_to_schema(trips, STORED_SCHEMA))


def merge_updates(
    table: DatePartitionedTable,
    updates: DataFrame,
    messages_per_pass: int = MESSAGES_PER_BATCH,
) -> None:
    """Apply ``updates``, reading and rewriting only the affected pickup day partitions.

    Messages are first appended to a log, from which each trip's latest version is selected. A stale
    message in a later merge therefore cannot overwrite a newer one or restore a deleted trip, and
    the merge is idempotent, even after an interruption.

    Days are merged in batches small enough to broadcast the updated keys, which avoids shuffling
    stored trips. A day over the limit gets its own batch, in which its trips are shuffled once.
    """
    table.require_stored()
    update_log = update_log_table(
        table.spark, join_path(table.location, LOG_FOLDER), PICKUP_TIME
    )
    messages = deduplicate_messages(conform_to_schema(updates, UPDATE_SCHEMA))
    days = table.partitions_of(messages)
    weeks = update_log.partitions_of(messages)
    append_new_messages(update_log, messages, weeks)

    table.recover()
    logged_messages = update_log.read(weeks)
    pickup_time = col(PICKUP_TIME)
    for batch_days in _batch_partitions(
        logged_messages.filter(is_on_days(pickup_time, days)), messages_per_pass
    ):
        merged = apply_updates(
            table.read(batch_days),
            logged_messages.filter(is_on_days(pickup_time, batch_days)),
        )
        table.rewrite(merged, batch_days, uuid.uuid4().hex, arranged=True)


def run_merge(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Merge ``trip_updates`` into the existing table in ``output_dir`` and return it."""
    table = trip_table(
        spark, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
    merge_updates(table, read_updates(spark, source))
    return table.read()


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Initialize the table from ``trips``, merge ``trip_updates`` into it and return the result."""
    trips = read_trips(spark, source)
    updates = read_updates(spark, source)
    table = trip_table(
        spark, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
    initialize_trip_table(table, trips)
    merge_updates(table, updates)
    return table.read()


def _batch_partitions(
    messages: DataFrame, messages_per_pass: int
) -> Iterator[Partitions]:
    daily_counts = (
        messages.groupBy(trip_date().cast("string").alias("day")).count().collect()
    )
    batch_days, message_count = [], 0
    for day, count in sorted(daily_counts, key=lambda row: row.day or ""):
        if batch_days and message_count + count > messages_per_pass:
            yield batch_days
            batch_days, message_count = [], 0
        batch_days.append(day)
        message_count += count
    if batch_days:
        yield batch_days
