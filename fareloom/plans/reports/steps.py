"""Intermediate report steps that can be run on their own to trace a metric to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from fareloom.functions.money import to_money
from fareloom.functions.trips import (
    AMOUNTS,
    DROPOFF_LOCATION,
    TRIP_KEY,
    PICKUP_LOCATION,
    average_fare,
    fare_totals,
    is_long_trip,
    revenue_totals,
    trip_date,
    duration_whole_minutes,
)
from fareloom.operators.ranking import sort_with_salt
from fareloom.operators.zones import (
    BOROUGH,
    ZONE_AND_BOROUGH,
    join_zones,
    totals_by_zone,
)
from fareloom.plans.reports.daily_max_tip import trips_with_max_tip
from fareloom.plans.reports.long_trips import long_trips, sort_by_duration_desc
from fareloom.sources.tables import Source, read_trips, read_zones


def long_trip_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unmodified source records that qualify as long trips."""
    return read_trips(spark, source).filter(is_long_trip())


def trip_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's duration in whole minutes, as used in the reports."""
    return read_trips(spark, source).select(
        *TRIP_KEY, duration_whole_minutes().alias("duration_minutes")
    )


def trip_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting date of each trip."""
    return read_trips(spark, source).select(*TRIP_KEY, trip_date().alias("trip_date"))


def amounts_as_money(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's amounts as decimals, rounded the same way as report totals."""
    amounts = (to_money(col(name)).alias(name) for name in AMOUNTS)
    return read_trips(spark, source).select(*TRIP_KEY, *amounts)


def pickup_zone_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips joined to their pickup zones, the rows that the fare report averages."""
    return join_zones(
        read_trips(spark, source), read_zones(spark, source), PICKUP_LOCATION
    )


def dropoff_zone_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips joined to their drop-off zones, the rows that the revenue report sums."""
    return join_zones(
        read_trips(spark, source), read_zones(spark, source), DROPOFF_LOCATION
    )


def unrounded_borough_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded revenue report, exposing NaN or overflowing sums that become null."""
    trips = read_trips(spark, source)
    zones = read_zones(spark, source)
    totals = totals_by_zone(trips, zones, DROPOFF_LOCATION, BOROUGH, revenue_totals())
    revenue = (col("revenue_cents") / 100).alias("total_revenue")
    return totals.select("borough", revenue, "trip_count").orderBy(
        desc("total_revenue")
    )


def zone_fare_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fare report with the fare sum and count used for each average."""
    trips = read_trips(spark, source)
    zones = read_zones(spark, source)
    totals = totals_by_zone(
        trips, zones, PICKUP_LOCATION, ZONE_AND_BOROUGH, fare_totals()
    )
    return totals.select("*", average_fare())


def long_trips_longest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key and duration of each long trip, sorted by duration descending."""
    durations = long_trips(read_trips(spark, source)).select(
        *TRIP_KEY, "duration_minutes"
    )
    return sort_by_duration_desc(durations)


def max_tip_trips_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key and tip of the trips with each date's maximum tip, sorted by date."""
    tips = read_trips(spark, source).select(*TRIP_KEY, "tip_amount")
    return sort_with_salt(trips_with_max_tip(tips), asc("trip_date"))
