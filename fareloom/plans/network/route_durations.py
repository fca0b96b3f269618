"""Compute exact median and tail percentiles of trip duration for each route."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.trips import (
    ROUTE,
    has_plausible_duration,
    has_route,
    duration_whole_seconds,
)
from fareloom.operators.percentiles import discrete_percentiles
from fareloom.sources.tables import Source, read_trips


def route_durations(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``trip_count`` and ``p<percent>_seconds`` per route, over plausible durations only.

    These have under 11,000 distinct whole-second values, which bounds every route's histogram size.
    """
    plausible = trips.filter(has_route() & has_plausible_duration())
    with_duration = plausible.withColumn("seconds", duration_whole_seconds())
    percentiles = discrete_percentiles(with_duration, ROUTE, "seconds", percents)
    return percentiles.toDF(
        *ROUTE, "trip_count", *(f"p{percent}_seconds" for percent in percents)
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return route_durations(read_trips(spark, source))
