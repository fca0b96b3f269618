"""Aggregate trip counts for publication at the finest grain that does not expose a single trip.

A single trip between two low-volume locations at a known hour can re-identify its passenger. Small
cells are therefore rolled up to coarser grains rather than suppressed, which preserves totals.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareloom.functions.columns import sum_columns
from fareloom.functions.trips import (
    TRIP_KEY,
    PICKUP_LOCATION,
    ROUTE,
    pickup_hour,
    trip_date,
    trip_month,
)
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize

# The grouping keys a published row may expose at each grain, from finest to coarsest.
GRAINS = {
    "route_hour": (*ROUTE, "trip_month", "trip_date", "pickup_hour"),
    "route_day": (*ROUTE, "trip_month", "trip_date"),
    "route_month": (*ROUTE, "trip_month"),
    "origin_month": (PICKUP_LOCATION, "trip_month"),
}
REMAINDER_GRAIN = "rest"


def publishable_counts(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return (grain, route, month, date, hour, trip_count) rows that count each trip exactly once.

    A trip is counted at the finest grain where its cell has at least ``min_trips`` unpublished
    trips, or else in the single ``REMAINDER_GRAIN`` row. Trips are deduplicated by trip key, so
    duplicates and reversals cannot inflate a cell.
    """
    time_columns = {
        "trip_month": trip_month(),
        "trip_date": trip_date(),
        "pickup_hour": pickup_hour(),
    }
    remaining = (
        trips.select(*TRIP_KEY)
        .distinct()
        .withColumns({**time_columns, "trip_count": lit(1)})
    )
    meets_threshold = col("trip_count") >= min_trips

    published = []
    for grain, keys in GRAINS.items():
        cells = materialize(remaining.groupBy(*keys).agg(*sum_columns(["trip_count"])))
        published.append(
            cells.filter(meets_threshold).select(lit(grain).alias("grain"), "*")
        )
        remaining = cells.filter(~meets_threshold)
    published.append(
        remaining.groupBy(lit(REMAINDER_GRAIN).alias("grain")).agg(
            *sum_columns(["trip_count"])
        )
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), published)


def run(spark: SparkSession, source: Source) -> DataFrame:
    return publishable_counts(read_trips(spark, source))
