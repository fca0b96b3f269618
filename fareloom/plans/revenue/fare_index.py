"""Daily price index for metered trips, with change point detection for tariff changes.

The average fare varies with trip mix and traffic. Comparing each fare with trips of the same
distance and duration controls for both and isolates the price change.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, exp, floor, ln, row_number

from fareloom.functions.clock import Period
from fareloom.functions.trips import (
    PICKUP_TIME,
    REPORTING_PERIOD,
    is_plausibly_metered,
    trip_date,
    duration_whole_minutes,
)
from fareloom.sources.tables import Source, read_trips

BANDS_PER_MILE = 4


def fare_index(
    trips: DataFrame,
    period: Period = REPORTING_PERIOD,
    min_relative_change: float = 0.02,
) -> DataFrame:
    """Return the daily like-for-like ``fare_index``, normalized to 1 over the whole period.

    ``step_ratio`` is the price level from that date onward divided by the level before it.
    ``tariff_change`` flags the best-fitting single change point, provided the change exceeds
    ``min_relative_change``.
    """
    # Unpartitioned windows are safe here because the input has only one row per day of the period.
    date_window = Window.orderBy("trip_date")
    before_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    after_window = date_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    count_before, count_after = (
        F.sum("trip_count").over(window) for window in (before_window, after_window)
    )
    mean_shift = (
        F.sum("premium").over(after_window) / count_after
        - F.sum("premium").over(before_window) / count_before
    )
    explained_sum_squares = (
        mean_shift * mean_shift / (1 / count_before + 1 / count_after)
    )
    is_best_split = (
        row_number().over(Window.orderBy(desc("explained"), "trip_date")) == 1
    )
    return (
        _daily_log_fare_residuals(trips.filter(period.contains(col(PICKUP_TIME))))
        .withColumns(
            {"step_ratio": exp(mean_shift), "explained": explained_sum_squares}
        )
        .select(
            "trip_date",
            "trip_count",
            exp(col("premium") / col("trip_count")).alias("fare_index"),
            "step_ratio",
            (
                is_best_split & (F.abs(col("step_ratio") - 1) > min_relative_change)
            ).alias("tariff_change"),
        )
        .fillna({"tariff_change": False})
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    return fare_index(read_trips(spark, source, period), period)


def _daily_log_fare_residuals(trips: DataFrame) -> DataFrame:
    """Return each date's trip count and sum of log-fare residuals relative to comparable trips."""
    distance_band = floor(col("trip_distance") * BANDS_PER_MILE).alias("length")
    stratum_window = Window.partitionBy("length", "minutes")
    mean_log_fare = F.sum("log_fares").over(stratum_window) / F.sum("trip_count").over(
        stratum_window
    )
    return (
        trips.filter(is_plausibly_metered())
        .groupBy(
            distance_band,
            duration_whole_minutes().alias("minutes"),
            trip_date().alias("trip_date"),
        )
        .agg(
            count("*").alias("trip_count"), F.sum(ln("fare_amount")).alias("log_fares")
        )
        .withColumn("premium", col("log_fares") - col("trip_count") * mean_log_fare)
        .groupBy("trip_date")
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("premium").alias("premium"))
    )
