"""Helpers for running numpy and Arrow code in Spark tasks on size-bounded chunks of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fareloom
from fareloom.llm.arrays import lengths_to_offsets
from fareloom.llm.corpus import sanitize_text

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 128

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

SLICE_VALUES = 1 << 14
TASKS_PER_SUM = 1024

Columns = Sequence[np.ndarray | pa.Array | list]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes``. A longer text gets its own chunk, unsplit."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def array_function(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which yields the results for each batch in chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_releasing_memory(batches):
            yield from func(values)

    _prepare_session(spark)
    return arrow_udf(process_batches, return_type)


def text_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a column by applying ``func`` to chunks of the ``text`` column, one value per row."""

    def process_chunks(texts: pa.Array) -> Iterator[pa.Array]:
        return (func(texts[rows]) for rows in iter_chunks(texts, chunk_bytes))

    return array_function(spark, process_chunks, return_type)(sanitize_text())


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each batch to any number of rows, which ``func`` yields as columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_releasing_memory(batches):
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per chunk, sized by the ``text`` column."""

    def process_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (func(batch[rows]) for rows in iter_chunks(batch["text"], chunk_bytes))

    return map_batches(df, process_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Groups are held in memory, so callers must bound their size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def sum_over_chunks(
    df: DataFrame,
    add_chunk: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Accumulate every chunk of ``df`` into a fixed-shape array using ``add_chunk``.

    Each task computes a partial sum. These are tree-aggregated slice by slice on the executors, so
    the driver receives a single array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in _iter_releasing_memory(batches):
            for rows in iter_chunks(batch["text"], chunk_bytes):
                add_chunk(total, batch[rows])
        for start in range(0, total.size, SLICE_VALUES):
            values = total.ravel()[start : start + SLICE_VALUES]
            if values.any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_slices(slices: pa.RecordBatch) -> Columns:
        values = sum(
            np.frombuffer(part.as_buffer(), dtype) for part in slices["values"]
        )
        return slices["start"][:1], [values.tobytes()]

    _prepare_session(df.sparkSession)
    schema = "start long, values binary"
    sums_df = df.mapInArrow(sum_partition, schema)
    sums_df = sums_df.withColumn("branch", floor(spark_partition_id() / TASKS_PER_SUM))
    for keys in (["start", "branch"], ["start"]):
        sums_df = map_groups(sums_df, keys, sum_slices, schema)
    result = np.zeros(shape, dtype)
    for start, values in sums_df.collect():
        result.ravel()[start : start + SLICE_VALUES] = np.frombuffer(values, dtype)
    return result


def _iter_releasing_memory[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Release unused memory to the OS after each batch. A reused worker would otherwise keep it."""
    for batch in batches:
        yield batch
        # The system pool is the heap that numpy allocates from.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as batches are buffered several times off-heap.

    The setting is not restored, since the DataFrame is evaluated lazily by the caller.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    _add_library_to_worker_path(spark)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Let local workers import a source checkout. On a cluster, install or ship the package."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(fareloom.__file__).resolve().parent.parent)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
