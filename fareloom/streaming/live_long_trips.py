"""Append long trips with their duration to a result table as trip files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fareloom.plans.reports.long_trips import long_trips
from fareloom.sources.schemas import TRIP_SCHEMA, extend_schema
from fareloom.storage import join_path
from fareloom.streaming.runner import start_query

OUTPUT_NAME = "live_long_trips.parquet"


def start(
    trips: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start the query. The file sink logs committed batches, so replays create no duplicates."""
    writer = long_trips(trips).writeStream.format("parquet")
    writer = writer.option("path", join_path(output_dir, OUTPUT_NAME))
    return start_query(writer, output_dir, OUTPUT_NAME, every_seconds)


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = extend_schema(TRIP_SCHEMA, duration_minutes=LongType())
    return spark.read.schema(schema).parquet(join_path(output_dir, OUTPUT_NAME))
