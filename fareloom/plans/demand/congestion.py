"""Passenger time lost to congestion, by pickup borough and hour of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit, when

from fareloom.functions.clock import SECONDS_PER_HOUR
from fareloom.functions.trips import (
    PICKUP_LOCATION,
    ROUTE,
    has_plausible_distance,
    has_plausible_duration,
    has_route,
    pickup_hour,
    duration_whole_seconds,
)
from fareloom.operators.joins import join_back, null_safe_join
from fareloom.operators.percentiles import continuous_percentiles
from fareloom.operators.zones import (
    BOROUGH,
    join_route_zones,
    deduplicate_zones,
    totals_by_zone,
)
from fareloom.sources.tables import Source, read_trips, read_zones
from fareloom.workspace import materialize

FREE_FLOW_PERCENTILE = 10
BOROUGH_PAIR = ("pickup_borough", "dropoff_borough")


def congestion_delay(
    trips: DataFrame, zones: DataFrame, min_trips: int = 10
) -> DataFrame:
    """Return the valid trip count, delay hours and delay share of trip time per borough and hour.

    Delay is the time a trip takes beyond the free-flow pace, the 10th percentile of seconds per
    mile on its route. Routes with fewer than ``min_trips`` fall back to their borough pair's pace.
    Trips with a missing or implausible duration or distance are counted as ``unjudged_trips``.
    Locations missing from the zone lookup have a null borough.
    """
    miles = col("trip_distance")
    seconds = col("seconds")
    is_plausible = has_plausible_duration() & has_plausible_distance()
    with_duration = trips.withColumn(
        "seconds", when(is_plausible, duration_whole_seconds())
    )
    with_pace = with_duration.filter(seconds.isNotNull()).withColumn(
        "pace", floor(seconds / miles)
    )
    delay = when(
        seconds.isNotNull(), greatest(seconds - miles * col("free_pace"), lit(0.0))
    )
    aggregations = {
        "trip_count": count(seconds),
        "unjudged_trips": count_if(seconds.isNull()),
        "seconds": F.sum(seconds),
        "lost": F.sum(delay),
    }
    with_baseline = join_back(
        with_duration, _free_flow_pace(with_pace, zones, min_trips), ROUTE, "left"
    )
    hourly_totals = totals_by_zone(
        with_baseline,
        zones,
        PICKUP_LOCATION,
        BOROUGH,
        aggregations,
        "left",
        pickup_hour=pickup_hour(),
    )
    return hourly_totals.select(
        "borough",
        "pickup_hour",
        "trip_count",
        "unjudged_trips",
        (col("lost") / SECONDS_PER_HOUR).alias("hours_lost"),
        (col("lost") / seconds).alias("lost_share"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return congestion_delay(read_trips(spark, source), read_zones(spark, source))


def _free_flow_pace(trips: DataFrame, zones: DataFrame, min_trips: int) -> DataFrame:
    """Return the free-flow pace (``free_pace``) of each route with at least one trip."""
    counts = trips.groupBy(*ROUTE, "pace").count()
    counts = materialize(
        join_route_zones(counts, deduplicate_zones(zones), BOROUGH, "left")
    )
    by_route, by_pair = (
        continuous_percentiles(
            counts, keys, "pace", [FREE_FLOW_PERCENTILE], step=1, weight="count"
        )
        for keys in ([*ROUTE, *BOROUGH_PAIR], BOROUGH_PAIR)
    )
    pace = col(f"p{FREE_FLOW_PERCENTILE}")
    use_route_pace = has_route() & (col("row_count") >= min_trips)
    joined = null_safe_join(
        by_route, by_pair.select(*BOROUGH_PAIR, pace.alias("pair_pace")), BOROUGH_PAIR
    )
    return joined.select(
        *ROUTE,
        when(use_route_pace, pace).otherwise(col("pair_pace")).alias("free_pace"),
    )
