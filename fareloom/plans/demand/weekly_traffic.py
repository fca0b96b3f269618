"""Demand, trip time and travel speed by pickup borough, weekday and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fareloom.functions.clock import iso_weekday
from fareloom.functions.trips import (
    PICKUP_LOCATION,
    PICKUP_TIME,
    duration_exact_minutes,
    has_plausible_distance,
    has_plausible_duration,
    pickup_hour,
)
from fareloom.operators.zones import BOROUGH, totals_by_zone
from fareloom.sources.tables import Source, read_trips, read_zones


def weekly_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips with a plausible duration and distance by borough and hour of the week.

    Speed is total miles divided by total hours, so that very short trips do not dominate it.
    """
    aggregations = {
        "trip_count": count("*"),
        "minutes": F.sum(duration_exact_minutes()),
        "miles": F.sum("trip_distance"),
    }
    time_keys = {
        "pickup_weekday": iso_weekday(col(PICKUP_TIME)),
        "pickup_hour": pickup_hour(),
    }
    valid_trips = trips.filter(has_plausible_duration() & has_plausible_distance())
    return totals_by_zone(
        valid_trips, zones, PICKUP_LOCATION, BOROUGH, aggregations, **time_keys
    ).select(
        "borough",
        *time_keys,
        "trip_count",
        (col("minutes") / col("trip_count")).alias("average_minutes"),
        (60 * col("miles") / col("minutes")).alias("speed_mph"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return weekly_traffic(read_trips(spark, source), read_zones(spark, source))
