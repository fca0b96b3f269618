"""Sessionize pickups by location, merging sessions that a late-arriving trip connects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fareloom.functions.clock import interval_seconds, start_of
from fareloom.functions.trips import PICKUP_LOCATION, PICKUP_TIME
from fareloom.operators.spells import merge_sessions, build_partial_sessions
from fareloom.sinks.dated_table import DatePartitionedTable, Partitions
from fareloom.storage import join_path
from fareloom.streaming.runner import start_query, merge_each_batch
from fareloom.workspace import materialize

OUTPUT_NAME = "live_busy_spells.parquet"
GAP_SECONDS = 600
STORED_DDL = (
    "pulocationid int, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trip_count bigint, "
    "within_week date"
)


def start(
    trips: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start the query. Each batch rewrites only the weeks within the session gap of its pickups.

    Sessions are partitioned by week. Those that span weeks, at most one per location and week, go
    in the null partition, which every batch also reads and rewrites. A location has at most 144
    sessions a day, so the table does not grow with the number of trips.
    """
    table = _output_table(trips.sparkSession, output_dir)
    first = col("first_pickup")
    last = col("last_pickup")
    gap = interval_seconds(GAP_SECONDS)
    within_week = when(
        start_of("week", first) == start_of("week", last), start_of("week", last)
    )

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, Partitions]:
        partial_sessions = materialize(
            build_partial_sessions(
                batch_df, [PICKUP_LOCATION], PICKUP_TIME, GAP_SECONDS
            )
        )
        padded_bounds = explode(array(first - gap, last + gap)).alias("within_week")
        weeks = [*table.partitions_of(partial_sessions.select(padded_bounds)), None]
        existing_sessions = table.read(weeks).drop("within_week")
        sessions = merge_sessions(
            existing_sessions.unionByName(partial_sessions),
            [PICKUP_LOCATION],
            GAP_SECONDS,
        )
        return sessions.withColumn("within_week", within_week), weeks

    pickups = trips.select(PICKUP_LOCATION, PICKUP_TIME).dropna()
    return start_query(
        merge_each_batch(pickups, table, merge_batch),
        output_dir,
        OUTPUT_NAME,
        every_seconds,
    )


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    return _output_table(spark, output_dir).read().drop("within_week")


def _output_table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    schema = StructType.fromDDL(STORED_DDL)
    return DatePartitionedTable(
        spark, join_path(output_dir, OUTPUT_NAME), schema, "within_week", "week"
    )
