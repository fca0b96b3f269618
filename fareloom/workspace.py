"""Materialize intermediate tables in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fareloom.session import temporary_settings
from fareloom.storage import join_path, hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(Path(tempfile.mkdtemp(prefix="fareloom-")).as_uri())
    return spark_context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    app_id = spark.sparkContext.applicationId
    return join_path(
        get_shared_folder(spark), f"fareloom-{app_id}", f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if it is not set."""
    return output_dir or new_scratch_folder(spark, "output")


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    location = new_scratch_folder(spark, "step")
    frame.write.mode("errorifexists").parquet(location, compression=compression)
    _tables_in_scope.get([]).append(location)
    return spark.read.schema(frame.schema).parquet(location)


def materialize_partitioned(
    frame: DataFrame, partition_col: str, compression: str | None = None
) -> DataFrame:
    """Like ``materialize``, but partitioned by ``partition_col``, which should have two distinct values.

    Filters on that column then benefit from partition pruning.
    """
    spark = frame.sparkSession
    location = new_scratch_folder(spark, "step")
    # Below this limit, a task keeps one file open per partition instead of sorting its rows.
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        frame.write.parquet(
            location,
            "errorifexists",
            partitionBy=partition_col,
            compression=compression,
        )
    _tables_in_scope.get([]).append(location)
    return spark.read.schema(frame.schema).parquet(location).select(*frame.columns)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.cache()
    finally:
        frame.unpersist()


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within the block.

    Write or collect results inside the block. Tables created outside any scope remain in the shared
    folder, like Spark's own checkpoints.
    """
    created_locations: list[str] = []
    token = _tables_in_scope.set(created_locations)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for location in created_locations:
            file_system, path = hadoop_path(spark, location)
            file_system.delete(path, True)
