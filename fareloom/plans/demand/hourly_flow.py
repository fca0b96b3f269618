"""Pickups and drop-offs per location and hour, showing surpluses and shortages of empty cabs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fareloom.functions.clock import SECONDS_PER_HOUR, slot_start
from fareloom.operators.stops import trip_stops
from fareloom.sources.tables import Source, read_trips


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Return net cab inflow and its daily running total for each location and hour with a stop."""
    day_window = Window.partitionBy("location_id", col("hour_start").cast("date"))
    return (
        trip_stops(trips)
        .withColumn("hour_start", slot_start(col("stopped_at"), SECONDS_PER_HOUR))
        .groupBy("location_id", "hour_start")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn(
            "net_since_midnight",
            F.sum("net_inflow").over(day_window.orderBy("hour_start")),
        )
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return hourly_flow(read_trips(spark, source))
