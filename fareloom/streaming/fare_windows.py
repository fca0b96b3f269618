"""Maintain pickup counts and average fares per zone over sliding one-hour windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fareloom.functions.clock import slot_start
from fareloom.functions.columns import alias_columns, sum_columns
from fareloom.functions.trips import (
    PICKUP_LOCATION,
    PICKUP_TIME,
    average_fare,
    fare_totals,
)
from fareloom.operators.zones import ZONE_AND_BOROUGH, join_zones
from fareloom.sinks.dated_table import DatePartitionedTable, Partitions
from fareloom.storage import join_path
from fareloom.streaming.runner import start_query, merge_each_batch
from fareloom.workspace import materialize

OUTPUT_NAME = "live_fare_windows.parquet"
WINDOW_SECONDS, STEP_SECONDS = 3600, 1800
STORED_DDL = (
    "window_start timestamp_ntz, zone string, borough string, "
    "trip_count bigint, fare_sum double, fare_count bigint"
)


def start(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start the query. Windows store sums and counts, so late trips can always be merged in."""
    table = _output_table(trips.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, Partitions]:
        batch_totals = materialize(_aggregate_windows(batch_df, zones))
        weeks = table.partitions_of(batch_totals)
        combined_df = table.read(weeks).unionByName(batch_totals)
        return (
            combined_df.groupBy("window_start", *ZONE_AND_BOROUGH).agg(
                *sum_columns(_aggregations())
            ),
            weeks,
        )

    pickups = trips.select(PICKUP_LOCATION, PICKUP_TIME, "fare_amount")
    return start_query(
        merge_each_batch(pickups, table, merge_batch),
        output_dir,
        OUTPUT_NAME,
        every_seconds,
    )


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    windows = _output_table(spark, output_dir).read()
    return windows.select(
        "window_start", *ZONE_AND_BOROUGH, "trip_count", average_fare()
    )


def _aggregate_windows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return partial window totals, aggregating trips once per slide interval, not per window."""
    bucketed_trips = trips.withColumn(
        "slot", slot_start(col(PICKUP_TIME), STEP_SECONDS)
    )
    slot_totals = bucketed_trips.groupBy(PICKUP_LOCATION, "slot").agg(
        *alias_columns(_aggregations())
    )
    window = F.window("slot", f"{WINDOW_SECONDS} seconds", f"{STEP_SECONDS} seconds")
    joined_df = join_zones(slot_totals, zones, PICKUP_LOCATION)
    return joined_df.select(
        window.start.alias("window_start"), *ZONE_AND_BOROUGH, *_aggregations()
    )


def _aggregations() -> dict[str, Column]:
    return {"trip_count": count("*"), **fare_totals()}


def _output_table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    schema = StructType.fromDDL(STORED_DDL)
    return DatePartitionedTable(
        spark, join_path(output_dir, OUTPUT_NAME), schema, "window_start", "week"
    )
