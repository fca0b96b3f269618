"""A plain Parquet table partitioned by day, week or month, with partition-level updates.

Updates use Spark's dynamic partition overwrite, which is sufficient when the new rows can be
recomputed from another source. When they are derived from the rows they replace, a failure
mid-commit would lose data, so ``rewrite`` stages them first and clears the staging area afterwards.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from fareloom import storage
from fareloom.functions.clock import Grain, start_of
from fareloom.sinks.results import overwrite_parquet
from fareloom.sources.day_folders import NULL_PARTITION

# Partition values: the start date as Spark formats it, or None for rows with a null timestamp.
Partitions = Collection[str | None]

# Staging and commit paths in the table directory; Parquet readers skip underscore-prefixed names.
STAGED_ROWS_PATH = "_staged/rows"
STAGED_MARKER = "_staged_change"
APPLIED_MARKER = "_applied_change"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table at ``location``, partitioned by ``time_column`` truncated to ``grain``.

    Concurrent writers are not supported. Set ``summary`` if partitions only ever hold a few rows.
    The partition column is named ``folder_name`` if given, otherwise after the grain.
    """

    spark: SparkSession
    location: str
    schema: StructType
    time_column: str
    grain: Grain
    summary: bool = False
    folder_name: str | None = None

    def require_stored(self) -> None:
        if not storage.exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no table at {self.location}")

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partitions of ``df``, bounded by date range rather than row count."""
        partitions = df.select(self._partition().alias("start")).distinct()
        return [
            row.start
            for row in partitions.select(col("start").cast("string")).collect()
        ]

    def falls_in(self, partitions: Partitions) -> Column:
        """Return a predicate matching rows whose ``time_column`` falls in one of ``partitions``."""
        predicate = self._partition().isin(
            [start for start in partitions if start is not None]
        )
        return predicate | isnull(self.time_column) if None in partitions else predicate

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = [self.location] if storage.exists(self.spark, self.location) else []
        else:
            paths = self._stored_folders(partitions)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._writer(self._arranged(df)).save(
            mode="overwrite", partitionOverwriteMode="static"
        )

    def append(self, df: DataFrame) -> None:
        self._writer(self._arranged(df)).save(mode="append")

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which must not be read from this table."""
        writer = self._writer(df if arranged else self._arranged(df))
        writer.save(mode="overwrite", partitionOverwriteMode="dynamic")

    def rewrite(
        self,
        df: DataFrame,
        partitions: Partitions,
        change_id: str,
        arranged: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` via staging, truncating those that get no rows.

        ``df`` may be read from this table, provided ``recover`` was called before reading it.
        ``change_id`` must differ from the previous change's id. Rows are shuffled at most once.
        Set ``arranged`` to skip the shuffle if each task's rows already span few partitions.
        """
        df = df.to(self.schema) if arranged or self.summary else self._arranged(df)
        overwrite_parquet(df, self._inside(STAGED_ROWS_PATH))
        manifest = json.dumps({"id": change_id, "partitions": list(partitions)})
        storage.write_marker(self.spark, self._inside(STAGED_MARKER), manifest)
        self._publish(partitions, change_id)

    def recover(self) -> str | None:
        """Complete any rewrite interrupted after staging and return the latest change id."""
        applied_id = storage.read_marker(self.spark, self._inside(APPLIED_MARKER))
        try:
            manifest = json.loads(
                storage.read_marker(self.spark, self._inside(STAGED_MARKER)) or ""
            )
        except json.JSONDecodeError:
            # A missing or incomplete marker means publishing never started.
            return applied_id
        if manifest["id"] != applied_id:
            self._publish(manifest["partitions"], manifest["id"])
        return manifest["id"]

    def _publish(self, partitions: Partitions, change_id: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            self._inside(STAGED_ROWS_PATH)
        )
        paths = self._stored_folders(partitions)
        old_files = {path: storage.list_entry_names(self.spark, path) for path in paths}
        self.overwrite(staged_df, arranged=not self.summary)
        # Every write generates new file names, so an unchanged partition received no rows.
        for path in paths:
            if storage.list_entry_names(self.spark, path) == old_files[path]:
                overwrite_parquet(staged_df.limit(0), path)
        storage.write_marker(self.spark, self._inside(APPLIED_MARKER), change_id)
        overwrite_parquet(self.read([]), self._inside(STAGED_ROWS_PATH))

    def _arranged(self, df: DataFrame) -> DataFrame:
        keyed_df = df.to(self.schema).withColumn(self._folder, self._partition())
        if self.summary:
            # Size-based coalescing would make a single task write all these small files.
            repartitioned_df = keyed_df.repartition(
                self.spark.sparkContext.defaultParallelism, self._folder
            )
        else:
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            repartitioned_df = keyed_df.hint("rebalance", self._folder)
        return repartitioned_df.drop(self._folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.withColumn(self._folder, self._partition()).write.partitionBy(
            self._folder
        )
        return writer.format("parquet").option("path", self.location)

    @property
    def _folder(self) -> str:
        return self.folder_name or self.grain

    def _partition(self) -> Column:
        return start_of(self.grain, col(self.time_column))

    def _stored_folders(self, partitions: Partitions) -> list[str]:
        requested_dirs = {
            f"{self._folder}={start or NULL_PARTITION}" for start in partitions
        }
        existing_dirs = requested_dirs & storage.list_entry_names(
            self.spark, self.location
        )
        return [self._inside(name) for name in sorted(existing_dirs)]

    def _inside(self, name: str) -> str:
        return storage.join_path(self.location, name)
