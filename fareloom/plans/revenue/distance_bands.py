"""Distribution of trips, fares and tips across one-mile distance bands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor, least, lit, when

from fareloom.functions.numeric import finite_or_null, is_positive
from fareloom.functions.trips import has_plausible_distance, paid_by_card
from fareloom.sources.tables import Source, read_trips


def fares_by_distance(trips: DataFrame, max_band: int = 30) -> DataFrame:
    """Return one row per one-mile band, with all longer trips grouped into ``max_band``."""
    band = least(floor("trip_distance"), lit(max_band)).cast("int")
    band_stats = (
        trips.filter(has_plausible_distance() & is_positive("fare_amount"))
        .groupBy(band.alias("distance_band"))
        .agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("average_fare"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
            avg(when(paid_by_card(), finite_or_null("tip_amount"))).alias(
                "average_card_tip"
            ),
        )
    )
    # Unpartitioned windows are safe here because the input has only one row per band.
    cumulative_window = Window.orderBy("distance_band")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("trip_count").over(cumulative_window) / F.sum(
        "trip_count"
    ).over(total_window)
    return band_stats.select(
        "distance_band",
        "trip_count",
        cumulative_share.alias("cumulative_share"),
        "average_fare",
        "fare_per_mile",
        "average_card_tip",
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return fares_by_distance(read_trips(spark, source))
