"""Month-over-month change in average fare per pickup zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, isnotnull, lag, try_divide, when

from fareloom.functions.numeric import is_positive
from fareloom.functions.trips import (
    PICKUP_LOCATION,
    PICKUP_TIME,
    average_fare,
    fare_totals,
    trip_month,
)
from fareloom.operators.zones import ZONE_AND_BOROUGH, totals_by_zone
from fareloom.sources.tables import Source, read_trips, read_zones


def monthly_fare_change(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's monthly mean positive fare and its ratio to the prior calendar month."""
    valid_trips = trips.filter(isnotnull(PICKUP_TIME) & is_positive("fare_amount"))
    monthly_totals = totals_by_zone(
        valid_trips,
        zones,
        PICKUP_LOCATION,
        ZONE_AND_BOROUGH,
        fare_totals(),
        trip_month=trip_month(),
    )
    zone_window = Window.partitionBy(*ZONE_AND_BOROUGH).orderBy("trip_month")
    is_consecutive_month = lag("trip_month").over(zone_window) == add_months(
        "trip_month", -1
    )
    previous_average = when(is_consecutive_month, lag("average_fare").over(zone_window))
    trip_count = col("fare_count").alias("trip_count")
    return (
        monthly_totals.select(
            *ZONE_AND_BOROUGH, "trip_month", trip_count, average_fare()
        )
        .withColumn("previous_average_fare", previous_average)
        .withColumn("fare_ratio", try_divide("average_fare", "previous_average_fare"))
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return monthly_fare_change(read_trips(spark, source), read_zones(spark, source))
