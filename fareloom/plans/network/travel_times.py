"""Build a shortest-path travel-time matrix that also covers location pairs with no direct trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.trips import DROPOFF_LOCATION, PICKUP_LOCATION, ROUTE
from fareloom.operators.shortest_paths import shortest_paths
from fareloom.plans.network.route_durations import route_durations
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the shortest-path travel time per location pair, with the direct time if available.

    Each edge (leg) is a route with at least ``min_trips`` trips, weighted by their median duration.
    """
    inter_location_trips = trips.filter(col(PICKUP_LOCATION) != col(DROPOFF_LOCATION))
    medians = route_durations(inter_location_trips, [50]).filter(
        col("trip_count") >= min_trips
    )
    edges = materialize(
        medians.select(*ROUTE, "p50_seconds").toDF("source", "target", "cost")
    )
    direct_costs = edges.withColumnRenamed("cost", "direct_cost")
    matrix = shortest_paths(edges).join(direct_costs, ["source", "target"], "left")
    return matrix.toDF(
        "origin_id", "destination_id", "travel_seconds", "leg_count", "direct_seconds"
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return travel_times(read_trips(spark, source))
