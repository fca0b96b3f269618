"""Detect days when a location's pickup count was far above or below its weekday baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    element_at,
    isnotnull,
    size,
    sort_array,
    weekday,
    when,
)

from fareloom.functions.clock import Period
from fareloom.functions.trips import (
    PICKUP_LOCATION,
    PICKUP_TIME,
    REPORTING_PERIOD,
    trip_date,
)
from fareloom.operators.gaps import fill_gaps
from fareloom.sources.tables import Source, read_trips


def detect_unusual_days(
    trips: DataFrame,
    period: Period = REPORTING_PERIOD,
    factor: int = 2,
    min_change: int = 5,
) -> DataFrame:
    """Return spikes and dips against each location's weekday median, including zero-pickup days.

    A day must deviate by both ``factor`` and ``min_change`` pickups, so that noise in low-volume
    locations does not cause false positives.
    """
    daily_counts = (
        trips.filter(isnotnull(PICKUP_LOCATION) & period.contains(col(PICKUP_TIME)))
        .groupBy(PICKUP_LOCATION, trip_date().alias("trip_date"))
        .agg(count("*").alias("pickups"))
    )
    weekday_window = Window.partitionBy(PICKUP_LOCATION, weekday("trip_date"))
    lower_median = element_at("counts", ceil(size("counts") / 2).cast("int"))
    pickups = col("pickups")
    baseline = col("usual_pickups")
    anomaly_type = when(pickups >= baseline * factor, "spike").when(
        pickups * factor <= baseline, "dip"
    )
    return (
        fill_gaps(daily_counts, [PICKUP_LOCATION], "trip_date", period.dates())
        .withColumn("counts", sort_array(collect_list("pickups").over(weekday_window)))
        .withColumn("usual_pickups", lower_median)
        .withColumn("verdict", anomaly_type)
        .filter(isnotnull("verdict") & (F.abs(pickups - baseline) >= min_change))
        .drop("counts")
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    return detect_unusual_days(read_trips(spark, source, period), period)
