"""Ride-sharing potential: small parties that took the same route at about the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from fareloom.functions.numeric import integer_divide
from fareloom.functions.trips import (
    TRIP_KEY,
    PICKUP_LOCATION,
    PICKUP_TIME,
    ROUTE,
    has_route,
)
from fareloom.operators.timeline import count_neighbours
from fareloom.sources.tables import Source, read_trips


def shareable_trips(
    trips: DataFrame, within_seconds: int = 300, max_passengers: int = 2
) -> DataFrame:
    """Count candidate trips, shareable trips and possible pairs per pickup location.

    Rows with the same trip key count as one candidate, so duplicates and reversals do not pair with
    the original trip. Pair counts are exact and computed without materializing the pairs.
    """
    is_small_party = col("passenger_count").between(1, max_passengers)
    candidates = trips.filter(is_small_party & has_route() & isnotnull(PICKUP_TIME))
    neighbour_counts = count_neighbours(
        candidates.select(*TRIP_KEY), ROUTE, PICKUP_TIME, within_seconds
    )

    event_count = col("event_count")
    later_count = col("later_count")
    has_partner = (event_count > 1) | (later_count > 0) | col("has_earlier")
    simultaneous_pairs = integer_divide(event_count * (event_count - 1), 2)
    return neighbour_counts.groupBy(PICKUP_LOCATION).agg(
        F.sum(event_count).alias("candidate_count"),
        F.sum(when(has_partner, event_count).otherwise(0)).alias("shareable_count"),
        F.sum(simultaneous_pairs + event_count * later_count).alias("pair_count"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return shareable_trips(read_trips(spark, source))
