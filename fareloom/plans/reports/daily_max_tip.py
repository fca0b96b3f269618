"""Maximum tip per pickup date, and the trips with that tip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fareloom.functions.trips import PICKUP_TIME, trip_date
from fareloom.operators.ranking import filter_group_max
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.tables import Source, read_trips

OUTPUT_NAME = "q4_max_tip_per_day.parquet"
TRIPS_OUTPUT_NAME = "q4_trips_with_max_tip.parquet"
PREVIEW_ROWS = 20


def max_tip_per_day(trips: DataFrame) -> DataFrame:
    """Return (trip_date, max_tip) per pickup date, grouping null pickup times under a null date."""
    return trips.groupBy(trip_date().alias("trip_date")).agg(
        F.max("tip_amount").alias("max_tip")
    )


def trips_with_max_tip(trips: DataFrame) -> DataFrame:
    """Return the trips with each date's maximum tip, including ties, with ``trip_date`` added."""
    trips_with_date = trips.filter(col(PICKUP_TIME).isNotNull()).withColumn(
        "trip_date", trip_date()
    )
    return filter_group_max(trips_with_date, ["trip_date"], "tip_amount")


def earliest_trips_with_max_tip(
    trips: DataFrame, max_tips: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of ``trips_with_max_tip`` by date, using ``max_tips``."""
    # Each daily maximum matches at least one trip, so only the first ``limit`` dates are needed.
    earliest_max_tips = (
        max_tips.dropna().orderBy("trip_date").limit(limit).alias("maxima")
    )
    trips_with_date = trips.withColumn("trip_date", trip_date()).alias("trips")
    join_condition = [
        col("trips.trip_date") == col("maxima.trip_date"),
        col("trips.tip_amount") == col("maxima.max_tip"),
    ]
    max_tip_trips = trips_with_date.join(
        broadcast(earliest_max_tips), join_condition, "left_semi"
    )
    return max_tip_trips.orderBy("trip_date").limit(limit)


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the daily maximum tips, and print the earliest matching trips."""
    trips = read_trips(spark, source)
    output_path = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    saved = overwrite_parquet(max_tip_per_day(trips), output_path)
    earliest_trips_with_max_tip(trips, saved, PREVIEW_ROWS).show(PREVIEW_ROWS)
    return saved


def run_trips(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return all trips with their date's maximum tip, and print the earliest ones."""
    output_path = resolve_result_location(spark, source, output_dir, TRIPS_OUTPUT_NAME)
    max_tip_trips = trips_with_max_tip(read_trips(spark, source))
    saved = overwrite_parquet(max_tip_trips.hint("rebalance", "trip_date"), output_path)
    saved.orderBy("trip_date").show(PREVIEW_ROWS)
    return saved
