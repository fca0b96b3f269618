"""An incrementally refreshed report of daily trip count, revenue and maximum tip."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fareloom.functions.clock import start_of_day, is_on_days
from fareloom.functions.columns import alias_columns
from fareloom.functions.trips import (
    TRIP_KEY,
    PICKUP_TIME,
    revenue_totals,
    total_revenue,
    trip_date,
)
from fareloom.operators.upsert import apply_updates
from fareloom.sinks.dated_table import DatePartitionedTable
from fareloom.sinks.results import resolve_result_location
from fareloom.sources.tables import (
    Source,
    read_trips,
    read_trips_for_days,
    read_updates,
)
from fareloom.workspace import resolve_output_folder

OUTPUT_NAME = "daily_totals.parquet"
REPORT_DDL = (
    "trip_date date, trip_count bigint, total_revenue decimal(15,2), max_tip double, "
    "refreshed boolean"
)
DEFAULT_CUTOFF = date(2024, 6, 1)


def daily_totals(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return trip count, revenue and maximum tip per pickup date after applying ``updates``."""
    current_trips = apply_updates(
        trips.select(*TRIP_KEY, "total_amount", "tip_amount"), updates
    )
    return (
        current_trips.groupBy(trip_date().alias("trip_date"))
        .agg(*alias_columns(revenue_totals()), F.max("tip_amount").alias("max_tip"))
        .select("trip_date", "trip_count", total_revenue(), "max_tip")
    )


def report_table(
    spark: SparkSession, source: Source, output_dir: str
) -> DatePartitionedTable:
    location = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    schema = StructType.fromDDL(REPORT_DDL)
    return DatePartitionedTable(
        spark, location, schema, "trip_date", "day", summary=True
    )


def write_report(
    table: DatePartitionedTable, trips: DataFrame, updates: DataFrame, cutoff: date
) -> None:
    """Overwrite the report, applying only the updates received before ``cutoff``."""
    totals = daily_totals(trips, updates.filter(~_received_since(cutoff)))
    table.replace(totals.withColumn("refreshed", lit(False)))


def refresh_report(table: DatePartitionedTable, source: Source, cutoff: date) -> None:
    """Rewrite only the date partitions affected by updates received since ``cutoff``.

    These dates are recomputed from their trips and full update history. Applying deltas to the
    stored aggregates would not work, as deleting the trip with the highest tip lowers the maximum.
    Partitions and row groups for other dates are pruned.
    """
    table.require_stored()
    updates = read_updates(table.spark, source)
    recent_updates = updates.filter(_received_since(cutoff))
    affected_days = table.partitions_of(
        recent_updates.select(trip_date().alias("trip_date"))
    )
    trips = read_trips_for_days(table.spark, source, affected_days)
    totals = daily_totals(
        trips, updates.filter(is_on_days(col(PICKUP_TIME), affected_days))
    )
    table.recover()
    table.rewrite(
        totals.withColumn("refreshed", lit(True)), affected_days, uuid.uuid4().hex
    )


def run_refresh(
    spark: SparkSession, source: Source, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh the existing report in ``output_dir`` and return the stored result."""
    table = report_table(spark, source, output_dir)
    refresh_report(table, source, cutoff)
    return table.read()


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the report as of ``cutoff``, then refresh it with all later updates."""
    resolved_dir = resolve_output_folder(spark, output_dir)
    table = report_table(spark, source, resolved_dir)
    write_report(table, read_trips(spark, source), read_updates(spark, source), cutoff)
    return run_refresh(spark, source, resolved_dir, cutoff)


def _received_since(cutoff: date) -> Column:
    return col("received_at") >= start_of_day(lit(cutoff))
