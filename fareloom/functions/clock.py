"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``timestampdiff`` and ``date_trunc`` first convert such values to the session time zone, so a trip
that spans a daylight-saving transition gains or loses an hour. Intervals and time windows are not
affected.

Spark's casts also allocate calendar objects for every row, so dates and hours are derived from
epoch seconds wherever that gives an exact result.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import batched, pairwise
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    sequence,
    trunc,
    unix_timestamp,
    weekday,
    when,
    window,
)

from fareloom.functions.numeric import integer_divide

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

RANGES_PER_FILTER = 16

Grain = Literal["day", "week", "month"]


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and duration comparisons."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch, with no loss of precision."""
    return elapsed_micros(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)


def elapsed_micros(start: Column, end: Column) -> Column:
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return integer_divide(interval, expr("INTERVAL 1 MICROSECOND"))


def elapsed_whole_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(elapsed_micros(start, end), MICROS_PER_SECOND)


def elapsed_whole_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(elapsed_micros(start, end), MICROS_PER_MINUTE)


def date_of(timestamp: Column) -> Column:
    day = date_from_unix_date((_epoch_seconds(timestamp) / SECONDS_PER_DAY).cast("int"))
    return when(_epoch_seconds(timestamp) > 0, day).otherwise(timestamp.cast("date"))


def hour_of(timestamp: Column) -> Column:
    hour = (_epoch_seconds(timestamp) % SECONDS_PER_DAY / SECONDS_PER_HOUR).cast("int")
    return when(_epoch_seconds(timestamp) > 0, hour).otherwise(F.hour(timestamp))


def start_of_day(timestamp: Column) -> Column:
    """Truncate a timestamp or date to midnight, as ``timestamp_ntz``."""
    return timestamp.cast("date").cast("timestamp_ntz")


def start_of(grain: Grain, timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first date of its day, week (from Monday) or month."""
    return date_of(timestamp) if grain == "day" else trunc(date_of(timestamp), grain)


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_of(timestamp)) + 1


def is_weekend(timestamp: Column) -> Column:
    return iso_weekday(timestamp) > 5


def slot_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the timestamp's tumbling window. Spark drops rows where it is null."""
    return window(timestamp, f"{window_seconds} seconds").start


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Read a period written as ``2024-04-01:2024-06-30``."""
        first, last = text.split(":")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    def split_before(self, day: date) -> tuple["Period", "Period"]:
        """Split into the period before ``day`` and the period starting on ``day``."""
        return Period(self.first, day - timedelta(days=1)), Period(day, self.last)

    def split_off_last_month(self) -> tuple["Period", "Period"]:
        return self.split_before(self.last.replace(day=1))

    def contains(self, timestamp: Column) -> Column:
        """Return a range predicate on the raw timestamp, so Parquet can skip row groups."""
        start = lit(self.first)
        end = lit(self.last + timedelta(days=1))
        return (timestamp >= start_of_day(start)) & (timestamp < start_of_day(end))

    def dates(self) -> Column:
        """Return an array column of every date in the period."""
        return sequence(lit(self.first), lit(self.last))


def is_on_days(timestamp: Column, days: Collection[str | None]) -> Column:
    """Return whether a timestamp falls on one of ``days``, where None matches null timestamps.

    A filter on a derived date cannot be pushed down to Parquet. To allow row group skipping, the
    raw timestamp is also checked against a few ranges that cover the days and exclude the largest
    gaps between them.
    """
    iso_dates = [day for day in days if day is not None]
    predicate = date_of(timestamp).isin(iso_dates)
    # Python dates stop at year 9999, so skip the range filters for days near or beyond the limits.
    if iso_dates and all(len(day) == 10 and "1000" < day < "9999" for day in iso_dates):
        dates = sorted(map(date.fromisoformat, iso_dates))
        gaps = sorted(pairwise(dates), key=lambda gap: gap[0] - gap[1])[
            : RANGES_PER_FILTER - 1
        ]
        gap_bounds = (day for gap in gaps if (gap[1] - gap[0]).days > 1 for day in gap)
        bounds = sorted([dates[0], *gap_bounds, dates[-1]])
        predicate &= reduce(
            or_, (Period(*span).contains(timestamp) for span in batched(bounds, 2))
        )
    return predicate | timestamp.isNull() if None in days else predicate


def _epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock epoch seconds, truncated toward zero (so rounded up before 1970)."""
    return unix_timestamp(timestamp.cast("timestamp_ntz"))
