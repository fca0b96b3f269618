"""Compact the small files of a partitioned table in place, preserving every row."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    element_at,
    lit,
    nullif,
    pmod,
    replace,
    split,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType

from fareloom import storage
from fareloom.operators.joins import join_back, null_safe_join
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.day_folders import NULL_PARTITION
from fareloom.sources.listing import list_files
from fareloom.sources.schemas import extend_schema
from fareloom.sources.tables import Source
from fareloom.workspace import materialize

OUTPUT_NAME = "compacted_files.parquet"
DEFAULT_TABLE = "trips_by_day.parquet"
TARGET_BYTES = 128 * 1024 * 1024

# Paths relative to the table directory. The marker holds the output file count while the staged
# rows are fully written but not yet published.
STAGED_ROWS_PATH = "_compacting/rows"
STAGED_MARKER = "_compacting_files"


def compact(
    spark: SparkSession, location: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Rewrite only the partitions that have more files than their size requires.

    The table must have one level of ``<column>=<value>`` partition directories. Returns the row
    count and the before and after file counts and sizes for each partition value (``folder``).
    Rows are staged first, so the next run can complete an interrupted compaction.
    """
    _publish_staged(spark, location)
    sizes_before = materialize(_folder_sizes(spark, location, "before"))
    target_files = ceil(col("bytes_before") / target_bytes)
    fragmented = sizes_before.withColumn("allowance", target_files).filter(
        col("files_before") > target_files
    )
    if names := [row.name for row in fragmented.select("name").collect()]:
        _stage_rows(spark, location, names, fragmented)
        _publish_staged(spark, location)

    rows = spark.read.schema("unread int").parquet(location, recursiveFileLookup=True)
    row_counts = rows.groupBy(_parent_folder("_metadata.file_path")).agg(
        count("*").alias("row_count")
    )
    sizes = null_safe_join(
        sizes_before,
        _folder_sizes(spark, location, "after"),
        ["parent", "name", "folder"],
    )
    metric_columns = ["files_before", "files_after", "bytes_before", "bytes_after"]
    partition_stats = sizes.join(row_counts, "parent", "left").fillna({"row_count": 0})
    return partition_stats.select("folder", "row_count", *metric_columns)


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    table: str = DEFAULT_TABLE,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact ``table`` in ``output_dir`` and write its file listing and partition statistics."""
    listing_path, stats_path = (
        resolve_result_location(spark, source, output_dir, name)
        for name in (OUTPUT_NAME, "compacted_folders.parquet")
    )
    location = storage.join_path(output_dir, table)
    partition_stats = compact(spark, location, target_bytes)
    overwrite_parquet(list_files(spark, location).hint("rebalance"), listing_path)
    return overwrite_parquet(partition_stats, stats_path)


def _stage_rows(
    spark: SparkSession, location: str, names: list[str], crowded: DataFrame
) -> None:
    """Stage the rows of the partitions to compact, assigning each row an output file ID."""
    partition_column = names[0].partition("=")[0]
    paths = [storage.join_path(location, name) for name in names]
    file_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    schema = extend_schema(file_schema, **{partition_column: StringType()})
    rows = spark.read.schema(schema).option("basePath", location).parquet(*paths)
    rows = rows.withColumn(
        "_draw", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    last_file_id = F.sum("allowance").over(Window.orderBy("name")) - 1
    file_ranges = crowded.select("folder", "allowance", last_file_id).toDF(
        partition_column, "_allowance", "_last"
    )
    file_id = (col("_last") - pmod("_draw", "_allowance")).cast("int").alias("_file")
    with_file_id = join_back(rows, file_ranges, [partition_column]).select(
        file_id, *schema.names
    )
    overwrite_parquet(with_file_id, storage.join_path(location, STAGED_ROWS_PATH))
    file_count = crowded.agg(F.sum("allowance")).first()[0]
    storage.write_marker(
        spark, storage.join_path(location, STAGED_MARKER), str(file_count)
    )


def _publish_staged(spark: SparkSession, location: str) -> None:
    marker_path, staging_path = (
        storage.join_path(location, name) for name in (STAGED_MARKER, STAGED_ROWS_PATH)
    )
    if file_count := storage.read_marker(spark, marker_path):
        rows = (
            spark.read.parquet(staging_path)
            .repartitionById(int(file_count), "_file")
            .drop("_file")
        )
        writer = rows.write.partitionBy(rows.columns[-1]).option("maxRecordsPerFile", 0)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            location, mode="overwrite"
        )
        storage.write_marker(spark, marker_path, "")
        overwrite_parquet(spark.range(0), staging_path)


def _folder_sizes(spark: SparkSession, location: str, moment: str) -> DataFrame:
    dir_name = _unescape(col("parent"))
    partition_value = nullif(
        _unescape(substring_index(dir_name, "=", -1)), lit(NULL_PARTITION)
    )
    return (
        list_files(spark, location)
        .groupBy(_parent_folder("_metadata.file_path"))
        .agg(
            count("*").alias(f"files_{moment}"),
            F.sum("size_bytes").alias(f"bytes_{moment}"),
        )
        .withColumns({"name": dir_name, "folder": partition_value})
        .filter(dir_name.contains("="))
    )


def _parent_folder(uri: str) -> Column:
    return element_at(split(uri, "/"), -2).alias("parent")


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
