"""Full-overwrite result writers. Parquet writers read their output back to avoid recomputation."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom import storage
from fareloom.session import temporary_settings
from fareloom.sources.tables import Source, input_locations
from fareloom.workspace import resolve_output_folder


def resolve_result_location(
    spark: SparkSession, source: Source, output_dir: str | None, name: str
) -> str:
    """Return the output path for the result ``name``, raising if it overlaps an input table."""
    location = storage.join_path(resolve_output_folder(spark, output_dir), name)
    if overlapping_inputs := storage.find_overlapping_paths(
        spark, location, input_locations(source)
    ):
        raise ValueError(
            f"The job would damage its own source {overlapping_inputs[0]} at {location}"
        )
    return location


def overwrite_parquet(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite all of ``location`` with ``df``, optionally partitioned, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def concurrent_output_writers(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per output partition instead of sorting."""
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    max_writers = str(folders + 1)
    return temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": max_writers}
    )


def overwrite_split_tables(
    df: DataFrame, location: str, partition_column: str, partition_values: Sequence[str]
) -> list[DataFrame]:
    """Overwrite one table per value at ``<location>/<partition_column>=<value>`` in a single pass.

    A value with no rows is written as an empty table, so its path always exists for readers.
    """
    spark = df.sparkSession
    with concurrent_output_writers(spark, len(partition_values)):
        empty_df = (
            overwrite_parquet(df, location, partition_column)
            .drop(partition_column)
            .limit(0)
        )
    paths = [
        storage.join_path(location, f"{partition_column}={value}")
        for value in partition_values
    ]
    for path in paths:
        if not storage.exists(spark, path):
            empty_df.write.parquet(path)
    return [spark.read.schema(empty_df.schema).parquet(path) for path in paths]


def replace_csv(df: DataFrame, location: str) -> None:
    """Overwrite ``location`` as CSV with a header, preserving whitespace, quotes and newlines."""
    df.write.mode("overwrite").csv(
        location,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_first_rows(stored_df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of a result in write order, scanning only its first files."""
    # Take one extra file because the first, and only the first, can be empty.
    files = sorted(stored_df.inputFiles())[: count + 1]
    file_names = [file.rsplit("/", 1)[-1] for file in files]
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    candidate_rows = stored_df.filter(file_name.isin(file_names) & (row_index < count))
    return candidate_rows.orderBy(file_name, row_index).limit(count)
