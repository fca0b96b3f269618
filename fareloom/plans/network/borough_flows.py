"""Build the origin-destination matrix between boroughs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareloom.functions.trips import (
    average_fare,
    fare_totals,
    revenue_totals,
    total_revenue,
)
from fareloom.operators.zones import BOROUGH, totals_by_zone_pair
from fareloom.sources.tables import Source, read_trips, read_zones


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue, mean fare and share of origin trips per ordered borough pair."""
    origin_total = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    return totals_by_zone_pair(
        trips, zones, BOROUGH, revenue_totals() | fare_totals()
    ).select(
        "pickup_borough",
        "dropoff_borough",
        "trip_count",
        total_revenue(),
        average_fare(),
        (col("trip_count") / origin_total).alias("origin_share"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return borough_flows(read_trips(spark, source), read_zones(spark, source))
