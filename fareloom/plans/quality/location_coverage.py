"""Trips and revenue that zone reports drop or double-count due to missing or duplicate zone IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fareloom.functions.columns import alias_columns, stack, sum_columns
from fareloom.functions.trips import (
    DROPOFF_LOCATION,
    PICKUP_LOCATION,
    ROUTE,
    revenue_totals,
    total_revenue,
)
from fareloom.operators.zones import location_key
from fareloom.sources.tables import Source, read_trips, read_zones


def location_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and drop-off location IDs that match zero or multiple lookup rows."""
    sides = stack(
        {"side": lit("pickup"), "location_id": col(PICKUP_LOCATION)},
        {"side": lit("dropoff"), "location_id": col(DROPOFF_LOCATION)},
    )
    aggregations = revenue_totals()
    location_totals = (
        trips.groupBy(*ROUTE)
        .agg(*alias_columns(aggregations))
        .select(sides, *aggregations)
        .groupBy("side", "location_id")
        .agg(*sum_columns(aggregations))
    )
    lookup_counts = zones.groupBy(location_key().alias("location_id")).agg(
        count("*").alias("zone_rows")
    )
    return (
        location_totals.join(lookup_counts, "location_id", "left")
        .fillna({"zone_rows": 0})
        .filter(col("zone_rows") != 1)
        .select("side", "location_id", "zone_rows", "trip_count", total_revenue())
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return location_coverage(read_trips(spark, source), read_zones(spark, source))
