"""Daily revenue per drop-off borough, with rolling seven-day and month-to-date totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from fareloom.functions.clock import Period
from fareloom.functions.money import to_cents, cents_to_money
from fareloom.functions.numeric import finite_or_null
from fareloom.functions.trips import (
    DROPOFF_LOCATION,
    PICKUP_TIME,
    REPORTING_PERIOD,
    trip_date,
)
from fareloom.operators.gaps import fill_gaps
from fareloom.operators.zones import BOROUGH, totals_by_zone
from fareloom.sources.tables import Source, read_trips, read_zones


def daily_revenue_trend(
    trips: DataFrame, zones: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return one row per borough and date in ``period``, including dates with no trips.

    NaN and infinite amounts are ignored so that one bad record cannot null out a month's totals.
    """
    aggregations = {
        "trip_count": count("*"),
        "cents": F.sum(to_cents(finite_or_null("total_amount"))),
    }
    period_trips = trips.filter(period.contains(col(PICKUP_TIME)))
    daily_totals = totals_by_zone(
        period_trips,
        zones,
        DROPOFF_LOCATION,
        BOROUGH,
        aggregations,
        trip_date=trip_date(),
    )
    rolling_7d_window = (
        Window.partitionBy("borough").orderBy("trip_date").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("borough", trunc("trip_date", "month")).orderBy(
        "trip_date"
    )
    return fill_gaps(daily_totals, BOROUGH, "trip_date", period.dates()).select(
        "borough",
        "trip_date",
        "trip_count",
        cents_to_money(col("cents")).alias("total_revenue"),
        cents_to_money(F.sum("cents").over(rolling_7d_window)).alias("revenue_7d"),
        cents_to_money(F.sum("cents").over(mtd_window)).alias("revenue_month_to_date"),
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    return daily_revenue_trend(
        read_trips(spark, source, period), read_zones(spark, source), period
    )
