"""Trip column names, business rules and derived columns shared by all jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, try_divide

from fareloom.functions import clock
from fareloom.functions.money import to_cents, cents_to_money

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_LOCATION = "pulocationid"
DROPOFF_LOCATION = "dolocationid"
ROUTE = (PICKUP_LOCATION, DROPOFF_LOCATION)

# Records have no trip id, so these columns form the natural key. Key comparisons are null-safe.
TRIP_KEY = ("vendorid", PICKUP_TIME, DROPOFF_TIME, PICKUP_LOCATION, DROPOFF_LOCATION)

# Line items that should sum to total_amount.
CHARGE_ITEMS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
AMOUNTS = (*CHARGE_ITEMS, "total_amount")

# Taximeter codes for payment_type and ratecodeid.
PAYMENT_TYPES = {"app": 0, "card": 1, "cash": 2, "free": 3, "disputed": 4}
METERED_RATE = 1

# A long trip exceeds both of these thresholds.
LONG_TRIP_PASSENGERS = 2
LONG_TRIP_MILES = 5

# Values outside these bounds are treated as meter errors.
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 10_800
MAX_TRIP_MILES = 200
MAX_FARE = 1000

# Default for every job that accepts a period.
REPORTING_PERIOD = clock.Period(date(2024, 4, 1), date(2024, 6, 30))


def trip_date() -> Column:
    return clock.date_of(col(PICKUP_TIME))


def trip_month() -> Column:
    return clock.start_of("month", col(PICKUP_TIME))


def pickup_hour() -> Column:
    return clock.hour_of(col(PICKUP_TIME))


def duration_whole_minutes() -> Column:
    return clock.elapsed_whole_minutes(col(PICKUP_TIME), col(DROPOFF_TIME))


def duration_whole_seconds() -> Column:
    return clock.elapsed_whole_seconds(col(PICKUP_TIME), col(DROPOFF_TIME))


def duration_exact_minutes() -> Column:
    return (
        clock.elapsed_micros(col(PICKUP_TIME), col(DROPOFF_TIME))
        / clock.MICROS_PER_MINUTE
    )


def is_long_trip(
    passengers: int = LONG_TRIP_PASSENGERS, miles: float = LONG_TRIP_MILES
) -> Column:
    """Return whether a trip exceeds both the ``passengers`` and ``miles`` thresholds."""
    # NaN compares greater than any number, but some Parquet writers omit it from their statistics.
    # Without isnan, predicate pushdown would skip a row group whose only matching distance is NaN.
    is_long_distance = (col("trip_distance") > miles) | isnan("trip_distance")
    return (col("passenger_count") > passengers) & is_long_distance


def has_plausible_duration() -> Column:
    """Return whether the duration is within the inclusive bounds; null if a timestamp is null."""
    micros = clock.elapsed_micros(col(PICKUP_TIME), col(DROPOFF_TIME))
    return (micros / clock.MICROS_PER_SECOND).between(
        MIN_TRIP_SECONDS, MAX_TRIP_SECONDS
    )


def has_plausible_distance() -> Column:
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_TRIP_MILES)


def has_plausible_fare() -> Column:
    return (col("fare_amount") > 0) & (col("fare_amount") <= MAX_FARE)


def has_plausible_readings() -> Column:
    return has_plausible_distance() & has_plausible_fare() & has_plausible_duration()


def is_plausibly_metered() -> Column:
    """Return whether a trip uses the metered rate and has plausible distance, fare and duration."""
    return (col("ratecodeid") == METERED_RATE) & has_plausible_readings()


def has_route() -> Column:
    return col(PICKUP_LOCATION).isNotNull() & col(DROPOFF_LOCATION).isNotNull()


def paid_by_card() -> Column:
    return col("payment_type") == PAYMENT_TYPES["card"]


def revenue_totals() -> dict[str, Column]:
    """Return the aggregates for ``total_revenue``; partial results can be merged by summing."""
    return {
        "revenue_cents": F.sum(to_cents(col("total_amount"))),
        "trip_count": count("*"),
    }


def total_revenue() -> Column:
    return cents_to_money(col("revenue_cents")).alias("total_revenue")


def fare_totals() -> dict[str, Column]:
    """Return the aggregates for ``average_fare``; partial results can be merged by summing."""
    return {"fare_sum": F.sum("fare_amount"), "fare_count": count("fare_amount")}


def average_fare() -> Column:
    return try_divide("fare_sum", "fare_count").alias("average_fare")
