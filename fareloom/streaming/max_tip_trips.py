"""Maintain each day's highest-tip trips, replacing stored trips when a higher tip arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from fareloom.functions.trips import PICKUP_TIME, trip_date
from fareloom.operators.joins import join_back
from fareloom.plans.reports.daily_max_tip import max_tip_per_day
from fareloom.sinks.dated_table import DatePartitionedTable, Partitions
from fareloom.sources.schemas import TRIP_SCHEMA, extend_schema
from fareloom.storage import join_path
from fareloom.streaming.runner import start_query, merge_each_batch
from fareloom.workspace import materialize

OUTPUT_NAME = "live_max_tip_trips.parquet"
STORED_SCHEMA = extend_schema(TRIP_SCHEMA, trip_date=DateType())


def start(
    trips: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start the query that merges each micro-batch into the daily max-tip table.

    A day's maximum never decreases, so a batch is only compared with the stored max-tip trips.
    """
    table = _output_table(trips.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, Partitions]:
        batch_max_tips = materialize(max_tip_per_day(batch_df))
        month_partitions = table.partitions_of(batch_max_tips)
        stored_trips = table.read(month_partitions)
        tips = stored_trips.select("trip_date", "tip_amount").union(batch_max_tips)
        max_tips = tips.groupBy("trip_date").agg(
            F.max("tip_amount").alias("tip_amount")
        )
        candidate_trips = stored_trips.unionByName(
            batch_df.withColumn("trip_date", trip_date())
        )
        return (
            join_back(candidate_trips, max_tips, max_tips.columns, "left_semi"),
            month_partitions,
        )

    valid_trips = trips.filter(isnotnull(PICKUP_TIME) & isnotnull("tip_amount"))
    return start_query(
        merge_each_batch(valid_trips, table, merge_batch),
        output_dir,
        OUTPUT_NAME,
        every_seconds,
    )


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    return _output_table(spark, output_dir).read()


def _output_table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, join_path(output_dir, OUTPUT_NAME), STORED_SCHEMA, "trip_date", "month"
    )
