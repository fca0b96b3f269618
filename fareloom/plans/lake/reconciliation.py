"""Reconcile the staged trip table against its source, day by day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64
from pyspark.sql.types import StringType

from fareloom import storage
from fareloom.functions.clock import Period
from fareloom.functions.trips import REPORTING_PERIOD, trip_date
from fareloom.plans.lake import daily_staging
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.day_folders import DAY_PARTITION_COLUMN, day_partition
from fareloom.sources.schemas import extend_schema
from fareloom.sources.tables import Source, read_trips

OUTPUT_NAME = "staging_reconciliation.parquet"


def reconcile(
    source_trips: DataFrame, staged_trips: DataFrame, period: Period
) -> DataFrame:
    """Return source, staged and wrong-partition row counts per pickup date, plus an ``identical``
    flag that is true when all values match and every staged row is in the correct partition.

    Each side is reduced to a checksum (a sum of row hashes) that ignores row order but detects
    duplicates. Only partial aggregates are shuffled, and a mismatch is missed only if the sums of
    the 64-bit hashes collide.
    """
    is_staged = col("is_copy")
    signed_hash = _row_hash(source_trips).cast("decimal(20,0)") * when(
        is_staged, -1
    ).otherwise(1)
    misplaced_count = count_if(
        is_staged & ~col(DAY_PARTITION_COLUMN).eqNullSafe(day_partition(period))
    )
    return (
        source_trips.withColumn("is_copy", lit(False))
        .unionByName(
            staged_trips.withColumn("is_copy", lit(True)), allowMissingColumns=True
        )
        .groupBy(trip_date().alias("trip_date"))
        .agg(
            count_if(~is_staged).alias("source_rows"),
            count_if(is_staged).alias("staged_rows"),
            misplaced_count.alias("misfiled_rows"),
            ((F.sum(signed_hash) == 0) & (misplaced_count == 0)).alias("identical"),
        )
    )


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compare ``trips`` with the day-partitioned staging table in ``output_dir``.

    If that table is missing, every day is reported with zero staged rows.
    """
    trips = read_trips(spark, source)
    location = storage.join_path(output_dir, daily_staging.OUTPUT_NAME)
    schema = extend_schema(trips.schema, **{DAY_PARTITION_COLUMN: StringType()})
    staged_trips = spark.read.schema(schema).parquet(
        *storage.filter_existing(spark, [location])
    )
    report_path = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    return overwrite_parquet(reconcile(trips, staged_trips, period), report_path)


def _row_hash(table: DataFrame) -> Column:
    # Spark's hash skips nulls, so add null flags to detect values shifted into adjacent null columns.
    return xxhash64(*table.columns, *map(isnull, table.columns))
