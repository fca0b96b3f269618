"""Rank locations by PageRank: the long-run distribution of cabs following passenger flows."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.trips import ROUTE, has_route
from fareloom.operators.page_rank import page_rank
from fareloom.sources.tables import Source, read_trips


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each location's outbound and inbound trip counts and its trip-weighted PageRank."""
    edges = (
        trips.filter(has_route())
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, damping).toDF(
        "location_id", "trips_out", "trips_in", "flow_rank"
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return flow_rank(read_trips(spark, source))
