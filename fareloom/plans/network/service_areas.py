"""Detect service areas: communities of locations within which trips tend to stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.trips import DROPOFF_LOCATION, PICKUP_LOCATION, ROUTE
from fareloom.operators.communities import find_communities
from fareloom.sources.tables import Source, read_trips


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Assign each location a community in the undirected trip graph, excluding self-loops."""
    inter_location_trips = trips.filter(col(PICKUP_LOCATION) != col(DROPOFF_LOCATION))
    edges = (
        inter_location_trips.groupBy(*ROUTE).count().toDF("source", "target", "weight")
    )
    return find_communities(edges).toDF(
        "location_id", "trip_ends", "community_id", "modularity"
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return find_service_areas(read_trips(spark, source))
