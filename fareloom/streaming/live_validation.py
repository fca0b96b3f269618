"""Route incoming trips to a valid or quarantine table using the batch job's validation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from fareloom.functions.clock import Period
from fareloom.functions.trips import REPORTING_PERIOD
from fareloom.plans.quality.validation import QUARANTINED, with_outcome
from fareloom.sinks.results import concurrent_output_writers
from fareloom.sources.schemas import TRIP_SCHEMA, extend_schema
from fareloom.storage import join_path
from fareloom.streaming.runner import start_query

OUTPUT_NAME = "live_checked_trips"
STORED_SCHEMA = extend_schema(TRIP_SCHEMA, reasons=StringType(), outcome=StringType())


def start(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    every_seconds: int | None = None,
    period: Period = REPORTING_PERIOD,
) -> StreamingQuery:
    """Start the query. Both outcomes are partitions of one file sink, so they commit atomically."""
    writer = (
        with_outcome(trips, zones, period)
        .writeStream.format("parquet")
        .partitionBy("outcome")
    )
    writer = writer.option("path", join_path(output_dir, OUTPUT_NAME))
    with concurrent_output_writers(trips.sparkSession, folders=2):
        return start_query(writer, output_dir, OUTPUT_NAME, every_seconds)


def result(
    spark: SparkSession, output_dir: str, outcome: str = QUARANTINED
) -> DataFrame:
    """Read trips with ``outcome`` via the sink root, whose metadata log lists committed files."""
    validated_trips = spark.read.schema(STORED_SCHEMA).parquet(
        join_path(output_dir, OUTPUT_NAME)
    )
    return validated_trips.filter(col("outcome") == outcome).drop("outcome")
