"""Upsert the latest version of each trip from a feed with out-of-order and duplicate messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fareloom.functions.trips import TRIP_KEY, PICKUP_TIME
from fareloom.operators.joins import broadcast_if_small, null_safe_join
from fareloom.operators.upsert import get_latest_updates
from fareloom.sinks.dated_table import DatePartitionedTable
from fareloom.sinks.update_log import (
    append_new_messages,
    deduplicate_messages,
    update_log_table,
)
from fareloom.sources.schemas import UPDATE_SCHEMA, extend_schema
from fareloom.storage import join_path
from fareloom.streaming.runner import for_each_batch, start_query

OUTPUT_NAME = "live_trip_versions.parquet"
LOG_NAME = "live_trip_version_log.parquet"
STORED_SCHEMA = extend_schema(UPDATE_SCHEMA, version_count=LongType())


def start(
    updates: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start the query. Each batch logs its new messages, then recomputes its trips from the log.

    Both steps are idempotent. Other trips in the affected pickup weeks are copied without a
    shuffle. A withdrawal that is the latest version is kept as a tombstone, so an older message
    arriving later cannot restore the trip.
    """
    table = _output_table(updates.sparkSession, output_dir)
    log = update_log_table(
        updates.sparkSession, join_path(output_dir, LOG_NAME), PICKUP_TIME
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        messages = deduplicate_messages(batch_df)
        weeks = log.partitions_of(messages)
        append_new_messages(log, messages, weeks)

        table.recover()
        updated_keys = broadcast_if_small(messages.select(*TRIP_KEY))
        history = null_safe_join(log.read(weeks), updated_keys, TRIP_KEY, "left_semi")
        unchanged_trips = null_safe_join(
            table.read(weeks), updated_keys, TRIP_KEY, "left_anti"
        )
        merged_df = unchanged_trips.unionByName(
            get_latest_updates(history, version_count=count("*"))
        )
        table.rewrite(merged_df, weeks, uuid.uuid4().hex, arranged=True)

    return start_query(
        for_each_batch(updates, upsert_batch), output_dir, OUTPUT_NAME, every_seconds
    )


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    return _output_table(spark, output_dir).read()


def _output_table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, join_path(output_dir, OUTPUT_NAME), STORED_SCHEMA, PICKUP_TIME, "week"
    )
