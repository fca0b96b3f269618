"""Cluster pickup locations by hourly demand profile, e.g. commuter, office and nightlife areas."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    when,
    zip_with,
)

from fareloom.functions.trips import PICKUP_LOCATION, pickup_hour
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize

HOURS = range(24)
RESTARTS = 3
MAX_ATTEMPTS = 100
MAX_ITERATIONS = 1000

# K-means samples its initial centroids per partition, so partitioning must depend only on the data.
PROFILES_PER_TASK = 100_000


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the ``profile`` (share of pickups by hour) of each location with enough trips."""
    hourly = (
        trips.groupBy(PICKUP_LOCATION, pickup_hour().alias("hour")).count().dropna()
    )
    hour_counts = (
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) for hour in HOURS
    )
    profiles = hourly.groupBy(PICKUP_LOCATION).agg(
        F.sum("count").alias("trip_count"),
        array(*(pickups / F.sum("count") for pickups in hour_counts)).alias("profile"),
    )
    return profiles.filter(col("trip_count") >= min_trips)


def cluster_locations(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20, seed: int = 0
) -> DataFrame:
    """Return each location's k-means cluster (smallest member id) and distance to its centroid."""
    profiles = materialize(hourly_profiles(trips, min_trips))
    num_profiles, num_distinct = profiles.agg(
        count("*"), count_distinct("profile")
    ).first()
    if num_distinct < 2:
        assigned = profiles.withColumn("prediction", lit(0))
    else:
        partitioned = profiles.repartition(
            num_profiles // PROFILES_PER_TASK + 1, PICKUP_LOCATION
        )
        points = partitioned.sortWithinPartitions(PICKUP_LOCATION)
        points = points.withColumn("features", array_to_vector("profile"))
        assigned = _fit_best_kmeans(
            points, min(num_clusters, num_distinct), seed
        ).transform(points)

    centroids = assigned.groupBy("prediction").agg(
        F.min(PICKUP_LOCATION).alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre"),
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.join(centroids, "prediction").select(
        PICKUP_LOCATION, "trip_count", "cluster_id", distance.alias("centre_distance")
    )


def run(spark: SparkSession, source: Source, seed: int = 0) -> DataFrame:
    return cluster_locations(read_trips(spark, source), seed=seed)


def _fit_best_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of ``RESTARTS`` fits, not counting fits with empty clusters."""
    models = (
        KMeans(k=num_clusters, seed=attempt_seed, maxIter=MAX_ITERATIONS, tol=1e-9).fit(
            points
        )
        for attempt_seed in range(seed, seed + MAX_ATTEMPTS)
    )
    valid_models = (model for model in models if all(model.summary.clusterSizes))
    return min(
        islice(valid_models, RESTARTS), key=lambda model: model.summary.trainingCost
    )
