"""Median and upper fare percentiles per pickup zone, which are robust to extreme outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.money import CENT
from fareloom.functions.numeric import is_finite
from fareloom.functions.trips import PICKUP_LOCATION
from fareloom.operators.percentiles import continuous_percentiles
from fareloom.operators.zones import ZONE_AND_BOROUGH, join_zones
from fareloom.sources.tables import Source, read_trips, read_zones

PERCENTILES = (50, 90, 99)


def fare_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the count, p50, p90 and p99 of finite fares per (zone, borough).

    An approximation would suffice, but fares have low cardinality, so using value counts is both
    exact and several times faster than running ``percentile_approx`` over every row.
    """
    fare_counts = (
        trips.filter(is_finite("fare_amount"))
        .groupBy(PICKUP_LOCATION, "fare_amount")
        .count()
    )
    counts_with_zones = join_zones(fare_counts, zones, PICKUP_LOCATION)
    quantiles = continuous_percentiles(
        counts_with_zones,
        ZONE_AND_BOROUGH,
        "fare_amount",
        PERCENTILES,
        step=CENT,
        weight="count",
    )
    return quantiles.select(
        *ZONE_AND_BOROUGH,
        col("row_count").alias("fare_count"),
        *(col(f"p{percent}").alias(f"p{percent}_fare") for percent in PERCENTILES),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return fare_quantiles(read_trips(spark, source), read_zones(spark, source))
