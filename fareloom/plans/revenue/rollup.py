"""Revenue and trips by month, drop-off borough and zone, with subtotals and a grand total."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import grouping, when

from fareloom.functions.columns import alias_columns, sum_columns
from fareloom.functions.trips import (
    DROPOFF_LOCATION,
    revenue_totals,
    total_revenue,
    trip_month,
)
from fareloom.operators.zones import join_zones
from fareloom.sources.tables import Source, read_trips, read_zones

LEVELS = ("trip_month", "borough", "zone")


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per group at each ``grain``, which separates subtotal nulls from data nulls.

    A rollup duplicates its input once per grain, so trips are pre-aggregated by location and month.
    """
    aggregations = revenue_totals()
    monthly_totals = trips.groupBy(
        DROPOFF_LOCATION, trip_month().alias("trip_month")
    ).agg(*alias_columns(aggregations))
    grain = (
        when(grouping("trip_month") == 1, "all")
        .when(grouping("borough") == 1, "month")
        .when(grouping("zone") == 1, "borough")
        .otherwise("zone")
    )
    return (
        join_zones(monthly_totals, zones, DROPOFF_LOCATION)
        .rollup(*LEVELS)
        .agg(grain.alias("grain"), *sum_columns(aggregations))
        .select("grain", *LEVELS, "trip_count", total_revenue())
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return revenue_rollup(read_trips(spark, source), read_zones(spark, source))
