"""Shared streaming helpers: file source, checkpointing and exactly-once batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareloom.sinks.dated_table import DatePartitionedTable, Partitions
from fareloom.storage import join_path
from fareloom.workspace import intermediate_scope

CHECKPOINT_FOLDER = "_checkpoints"

# By default Spark silently skips a file that is over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_pattern: str = "*",
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir`` that match ``file_pattern``, using ``schema``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir, pathGlobFilter=file_pattern).select(
        *schema.names
    )


def start_query(
    writer: DataStreamWriter, output_dir: str, name: str, every_seconds: int | None
) -> StreamingQuery:
    """Start or resume a query with a processing-time trigger, or ``availableNow`` if no interval is set.

    The checkpoint is stored next to the output, since neither is usable without the other.
    """
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.option(
        "checkpointLocation", join_path(output_dir, CHECKPOINT_FOLDER, name)
    ).start()


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``write_batch``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with intermediate_scope(stream.sparkSession):
            write_batch(batch_df)

    return stream.writeStream.foreachBatch(process_batch)


def merge_each_batch(
    stream: DataFrame,
    table: DatePartitionedTable,
    merge_batch: Callable[[DataFrame], tuple[DataFrame, Partitions]],
) -> DataStreamWriter:
    """Return a writer that merges each micro-batch into ``table`` exactly once.

    ``merge_batch`` returns the new contents of the affected partitions, and their names.
    Spark replays the last batch after a restart; the table's latest change ID shows whether that
    batch was already committed. A query with a different checkpoint would double-count the data,
    so it is rejected.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        change_id = f"{query_id}/{batch_id}"
        last_change_id = table.recover()
        if last_change_id and not last_change_id.startswith(f"{query_id}/"):
            raise RuntimeError(f"{table.location} was written under another checkpoint")
        if last_change_id != change_id:
            with intermediate_scope(table.spark):
                table.rewrite(*merge_batch(batch_df), change_id)

    return stream.writeStream.foreachBatch(process_batch)
