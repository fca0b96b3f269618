"""Share, average duration and average fare of long-distance group trips per pickup zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from fareloom.functions.trips import (
    PICKUP_LOCATION,
    is_long_trip,
    duration_whole_minutes,
)
from fareloom.operators.zones import ZONE_AND_BOROUGH, totals_by_zone
from fareloom.sources.tables import Source, read_trips, read_zones


def long_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip counts and long trips' share, mean duration and mean fare per (zone, borough)."""
    flagged = trips.select(
        PICKUP_LOCATION,
        is_long_trip().alias("is_long"),
        when(is_long_trip(), duration_whole_minutes()).alias("minutes"),
        when(is_long_trip(), col("fare_amount")).alias("fare"),
    )
    aggregations = {
        "trip_count": count("*"),
        "long_trip_count": count_if("is_long"),
        "minute_sum": F.sum("minutes"),
        "minute_count": count("minutes"),
        "fare_sum": F.sum("fare"),
        "fare_count": count("fare"),
    }
    return totals_by_zone(
        flagged, zones, PICKUP_LOCATION, ZONE_AND_BOROUGH, aggregations
    ).select(
        *ZONE_AND_BOROUGH,
        "trip_count",
        "long_trip_count",
        try_divide("long_trip_count", "trip_count").alias("long_share"),
        try_divide("minute_sum", "minute_count").alias("long_average_minutes"),
        try_divide("fare_sum", "fare_count").alias("long_average_fare"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return long_trip_share(read_trips(spark, source), read_zones(spark, source))
