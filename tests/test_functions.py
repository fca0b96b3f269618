"""Edge-case tests for date/time arithmetic, money conversion and lookup keys."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fareloom.functions import clock
from fareloom.functions.money import to_cents, cents_to_money, to_money
from fareloom.functions.trips import (
    PICKUP_TIME,
    has_plausible_duration,
    duration_whole_minutes,
)
from fareloom.operators.zones import location_key
from tests.support import at, create_dataframe, collect_rows, trip, zone

# Pre-epoch, the last microsecond of a Sunday, a DST gap, a DST overlap and a leap day.
TIMESTAMPS = [
    at("1969-12-31 23:59:59.5"),
    at("2024-06-30 23:59:59.999999"),
    at("2024-03-10 02:30"),
    at("2024-11-03 01:30"),
    at("2024-02-29 00:00"),
]


def evaluate_column(spark, records, column, table="trips"):
    return [
        value
        for (value,) in collect_rows(
            create_dataframe(spark, table, records).select(column)
        )
    ]


def test_calendar_fields_use_wall_clock_time(spark):
    pickup = col(PICKUP_TIME)
    fields_df = create_dataframe(spark, "trips", map(trip, TIMESTAMPS)).select(
        clock.start_of("day", pickup),
        clock.start_of("week", pickup),
        clock.start_of("month", pickup),
        clock.hour_of(pickup),
        clock.iso_weekday(pickup),
    )
    assert collect_rows(fields_df) == [
        (
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
            hour,
            day.isoweekday(),
        )
        for day, hour in ((time.date(), time.hour) for time in TIMESTAMPS)
    ]


def test_duration_minutes_truncate_toward_zero(spark):
    expected = {119: 1, -119: -1, 59.999999: 0, 60: 1, None: None}
    trips = [trip(seconds=seconds) for seconds in expected]
    assert evaluate_column(spark, trips, duration_whole_minutes()) == list(
        expected.values()
    )


def test_duration_minutes_ignore_daylight_saving(spark):
    trips = [trip(time, 3600) for time in TIMESTAMPS]
    assert evaluate_column(spark, trips, duration_whole_minutes()) == [60] * len(
        TIMESTAMPS
    )


def test_duration_bounds_have_microsecond_precision(spark):
    expected = {
        59.999999: False,
        60: True,
        10800: True,
        10800.000001: False,
        None: None,
    }
    trips = [trip("2024-06-01 10:00:00.7", seconds) for seconds in expected]
    assert evaluate_column(spark, trips, has_plausible_duration()) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "convert", [to_money, lambda amount: cents_to_money(to_cents(amount))]
)
def test_money_rounds_half_away_from_zero_and_returns_null_for_invalid_amounts(
    spark, convert
):
    amounts = [1.005, 2.005, -2.015, 1e14, math.nan, math.inf]
    trips = [trip(total_amount=amount) for amount in amounts]
    expected = [Decimal("1.01"), Decimal("2.01"), Decimal("-2.02"), None, None, None]
    assert evaluate_column(spark, trips, convert(col("total_amount"))) == expected


def test_sum_of_cents_preserves_precision_across_magnitudes(spark):
    amount = when(col("id") == 0, 9e12).otherwise(0.07)
    total_df = spark.range(100_001, numPartitions=1).agg(
        cents_to_money(F.sum(to_cents(amount)))
    )
    assert collect_rows(total_df) == [(Decimal("9000000007000.00"),)]


def test_location_key_parses_only_valid_integers(spark):
    expected = {
        " 7 ": 7,
        "007": 7,
        "+7": 7,
        "7.0": None,
        "7a": None,
        "": None,
        "2147483648": None,
    }
    assert evaluate_column(spark, map(zone, expected), location_key(), "zones") == list(
        expected.values()
    )


def test_period_splits_off_last_month():
    earlier, last_month = clock.Period.parse(
        "2024-04-01:2024-06-30"
    ).split_off_last_month()
    assert (earlier.last, last_month.first, last_month.day_count) == (
        date(2024, 5, 31),
        date(2024, 6, 1),
        30,
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        clock.Period.parse("2024-06-30:2024-04-01")
