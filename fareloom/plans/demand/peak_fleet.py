"""Daily peak number of concurrent trips, a lower bound on the required fleet size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from fareloom.functions.trips import DROPOFF_TIME, PICKUP_TIME, has_plausible_duration
from fareloom.operators.timeline import daily_overlap
from fareloom.sources.tables import Source, read_trips


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's peak concurrency and its earliest time, ignoring implausible durations."""
    concurrency = daily_overlap(
        trips.filter(has_plausible_duration()), PICKUP_TIME, DROPOFF_TIME
    )
    sort_key = struct(-col("under_way"), "at")
    return (
        concurrency.filter(col("under_way") > 0)
        .groupBy(col("day").alias("trip_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            min_by("at", sort_key).alias("peak_at"),
        )
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return peak_concurrent_trips(read_trips(spark, source))
