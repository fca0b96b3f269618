"""Ingest and deduplicate the update feed, store late messages separately and monitor vendor delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fareloom.functions.clock import SECONDS_PER_DAY, date_of, elapsed_whole_seconds
from fareloom.functions.trips import DROPOFF_TIME
from fareloom.sinks.dated_table import DatePartitionedTable
from fareloom.sinks.update_log import (
    append_new_messages,
    deduplicate_messages,
    update_log_table,
)
from fareloom.storage import join_path
from fareloom.streaming.runner import for_each_batch, start_query

OUTPUT_NAME = "live_update_delays.parquet"
TIMELY_NAME = "timely_updates.parquet"
LATE_NAME = "late_updates.parquet"
LATE_THRESHOLD_SECONDS = SECONDS_PER_DAY
STORED_DDL = (
    "received_date date, vendorid int, message_count bigint, late_count bigint, "
    "max_delay_seconds bigint"
)


def delay_seconds() -> Column:
    return elapsed_whole_seconds(col(DROPOFF_TIME), col("received_at"))


def is_late() -> Column:
    """Flag messages whose delay exceeds the threshold, regardless of which batch they arrive in."""
    return (delay_seconds() > LATE_THRESHOLD_SECONDS).eqNullSafe(True)


def build_delay_report(messages: DataFrame) -> DataFrame:
    """Aggregate the message count, late count and maximum delay by received date and vendor."""
    received_date = date_of(col("received_at")).alias("received_date")
    return messages.groupBy(received_date, "vendorid").agg(
        count("*").alias("message_count"),
        count_if(is_late()).alias("late_count"),
        F.max(delay_seconds()).alias("max_delay_seconds"),
    )


def start(
    updates: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Append new messages to the timely or late table, then recompute the report for affected weeks.

    Each step is idempotent, so a batch can be interrupted at any point and replayed.
    """
    spark = updates.sparkSession
    report_table = _output_table(spark, output_dir)
    timely_table = update_log_table(
        spark, join_path(output_dir, TIMELY_NAME), "received_at"
    )
    late_table = update_log_table(
        spark, join_path(output_dir, LATE_NAME), "received_at"
    )

    def write_batch(batch_df: DataFrame) -> None:
        messages = deduplicate_messages(batch_df)
        weeks = timely_table.partitions_of(messages)
        append_new_messages(timely_table, messages.filter(~is_late()), weeks)
        append_new_messages(late_table, messages.filter(is_late()), weeks)
        report_table.overwrite(
            build_delay_report(
                timely_table.read(weeks).unionByName(late_table.read(weeks))
            )
        )

    return start_query(
        for_each_batch(updates, write_batch), output_dir, OUTPUT_NAME, every_seconds
    )


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    return _output_table(spark, output_dir).read()


def _output_table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    location = join_path(output_dir, OUTPUT_NAME)
    schema = StructType.fromDDL(STORED_DDL)
    return DatePartitionedTable(
        spark, location, schema, "received_date", "week", summary=True
    )
