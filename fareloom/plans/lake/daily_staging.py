"""Partition trips by pickup day so that jobs filtering on date can prune partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fareloom.functions.clock import Period
from fareloom.functions.trips import PICKUP_TIME, REPORTING_PERIOD
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.day_folders import DAY_PARTITION_COLUMN, day_partition
from fareloom.sources.tables import Source, read_trips

OUTPUT_NAME = "trips_by_day.parquet"


def stage_by_day(trips: DataFrame, location: str, period: Period) -> DataFrame:
    """Overwrite and return the table at ``location``. Skewed days are split across tasks."""
    with_day = trips.withColumn(DAY_PARTITION_COLUMN, day_partition(period))
    return overwrite_parquet(
        with_day.hint("rebalance", DAY_PARTITION_COLUMN), location, DAY_PARTITION_COLUMN
    )


def summarize_days(staged: DataFrame) -> DataFrame:
    """Return the row count, first and last pickup time and file count of each day partition."""
    return staged.groupBy(DAY_PARTITION_COLUMN).agg(
        count("*").alias("row_count"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        count_if(col("_metadata.row_index") == 0).alias("file_count"),
    )


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Stage the trips delivered for ``period`` and return a summary of the written table."""
    location = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    return summarize_days(stage_by_day(read_trips(spark, source), location, period))
