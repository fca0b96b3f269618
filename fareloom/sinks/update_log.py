"""Append-only logs of update messages, deduplicated across redeliveries."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.sinks.dated_table import DatePartitionedTable, Partitions
from fareloom.sources.schemas import UPDATE_SCHEMA
from fareloom.workspace import materialize


def update_log_table(
    spark: SparkSession, location: str, time_column: str
) -> DatePartitionedTable:
    """Return the update log at ``location``, partitioned by the week of ``time_column``."""
    return DatePartitionedTable(spark, location, UPDATE_SCHEMA, time_column, "week")


def deduplicate_messages(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id`` and materialize, since each use would rescan the micro-batch."""
    return materialize(updates.dropDuplicates(["update_id"]))


def append_new_messages(
    log: DatePartitionedTable, messages: DataFrame, weeks: Partitions
) -> None:
    """Append messages not yet in the log. They must be deduplicated and fall within ``weeks``.

    Duplicates share their timestamps, so checking only these partitions catches them however late
    they arrive. The append is idempotent: a retry after a failure adds only the missing messages.
    """
    logged_messages = log.read(weeks)
    if logged_messages.inputFiles():
        # Semi join first, so a small batch filters the logged ids instead of shuffling them.
        existing_ids = logged_messages.select("update_id").join(
            messages, "update_id", "left_semi"
        )
        messages = messages.join(existing_ids, "update_id", "left_anti")
    log.append(messages)
