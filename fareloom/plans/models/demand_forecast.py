"""Forecast next week's hourly pickups per location from the preceding weeks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    sqrt,
    when,
)

from fareloom.functions.clock import Period, is_weekend, start_of_day
from fareloom.functions.trips import (
    PICKUP_LOCATION,
    PICKUP_TIME,
    REPORTING_PERIOD,
    pickup_hour,
    trip_date,
)
from fareloom.operators.gaps import fill_gaps
from fareloom.sources.tables import Source, read_trips

HOURS_PER_WEEK = 168
RECENT_WEEKS = 4

# (grouping keys, prior strength) pairs, from coarse to fine, for scaling expected pickups toward
# observed ones. A group gets 50% weight when its pickup count equals the prior strength.
CORRECTIONS = (
    ((PICKUP_LOCATION,), 0),
    (("weekend", "hour"), 5),
    (("hour_of_week",), 30),
    ((PICKUP_LOCATION, "quarter_of_day"), 20),
    ((PICKUP_LOCATION, "weekend", "hour"), 15),
    ((PICKUP_LOCATION, "hour_of_week"), 60),
)
TREND_PRIOR_PICKUPS = 300


def forecast_demand(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Forecast the last week of ``period`` from its earlier weeks, alongside baseline and actuals.

    The baseline is the location's mean for that hour of the week, which is mostly noise in
    low-volume locations. The forecast shrinks each location's seasonality toward the citywide one,
    less so the more pickups it has. One-off spikes are capped and the recent trend is extrapolated.
    """
    train_weeks, extra_days = divmod(period.day_count - 7, 7)
    if extra_days or train_weeks < 2:
        raise ValueError("The period must consist of at least three whole weeks")

    forecast_start = start_of_day(lit(period.last - timedelta(days=6)))
    hour_start = forecast_start + make_dt_interval(hours="hour_of_week")
    all_hours = sequence(lit(0), lit(HOURS_PER_WEEK - 1))
    history = _hourly_history(trips, period, train_weeks)
    grid = fill_gaps(history, [PICKUP_LOCATION], "hour_of_week", all_hours).withColumns(
        {
            "hour_start": hour_start,
            "hour": hour(hour_start),
            "quarter_of_day": floor(hour(hour_start) / 6),
            "weekend": is_weekend(hour_start),
            "observed": _winsorized_total(train_weeks),
            "expected": lit(1.0),
            "location_total": F.sum("total").over(Window.partitionBy(PICKUP_LOCATION)),
            "location_recent": F.sum("recent").over(
                Window.partitionBy(PICKUP_LOCATION)
            ),
        }
    )
    grid = grid.filter(col("location_total") > 0)
    for keys, prior_strength in CORRECTIONS:
        window = Window.partitionBy(*keys)
        ratio = (F.sum("observed").over(window) + prior_strength) / (
            F.sum("expected").over(window) + prior_strength
        )
        grid = grid.withColumn("expected", col("expected") * ratio)

    expected_recent = (
        col("location_total") * min(RECENT_WEEKS, train_weeks) / train_weeks
    )
    trend = (col("location_recent") + TREND_PRIOR_PICKUPS) / (
        expected_recent + TREND_PRIOR_PICKUPS
    )
    return grid.select(
        PICKUP_LOCATION,
        "hour_start",
        "actual_pickups",
        (col("total") / train_weeks).alias("baseline_pickups"),
        (col("expected") / train_weeks * trend).alias("forecast_pickups"),
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    return forecast_demand(read_trips(spark, source, period), period)


def _hourly_history(trips: DataFrame, period: Period, train_weeks: int) -> DataFrame:
    """Aggregate training and holdout-week pickups per location and hour of the week."""
    day = datediff(trip_date(), lit(period.first))
    hour_of_week = pmod(day, lit(7)) * 24 + pickup_hour()
    week = col("week")
    train_count = when(week < train_weeks, col("count"))
    return (
        trips.filter(isnotnull(PICKUP_LOCATION) & period.contains(col(PICKUP_TIME)))
        .withColumns({"week": floor(day / 7), "hour_of_week": hour_of_week})
        .groupBy(PICKUP_LOCATION, "week", "hour_of_week")
        .count()
        .groupBy(PICKUP_LOCATION, "hour_of_week")
        .agg(
            F.sum(train_count).alias("total"),
            F.max(train_count).alias("busiest"),
            F.sum(when(week >= train_weeks - RECENT_WEEKS, train_count)).alias(
                "recent"
            ),
            F.sum(when(week == train_weeks, col("count"))).alias("actual_pickups"),
        )
    )


def _winsorized_total(train_weeks: int) -> Column:
    """Return the total, capping the busiest week at a Poisson upper bound from the other weeks."""
    others_total = col("total") - col("busiest")
    others_mean = others_total / (train_weeks - 1)
    return others_total + least("busiest", others_mean + 4 * sqrt(others_mean + 1))
