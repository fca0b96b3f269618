"""Registry of the four scheduled reports, keyed by the job names that schedulers use."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans.reports import (
    borough_revenue,
    daily_max_tip,
    long_trips,
    zone_fares,
)
from fareloom.sources.tables import Source


class Report(NamedTuple):
    """A report's entry point, output directory name and the column summed for control totals."""

    run: Callable[[SparkSession, Source, str | None], DataFrame]
    output_name: str
    measure: str


REPORTS = {
    "LongTrips": Report(long_trips.run, long_trips.OUTPUT_NAME, "duration_minutes"),
    "AvgFareByZone": Report(zone_fares.run, zone_fares.OUTPUT_NAME, "average_fare"),
    "AmountsPerBorough": Report(
        borough_revenue.run, borough_revenue.OUTPUT_NAME, "total_revenue"
    ),
    "MaxTipPerDay": Report(daily_max_tip.run, daily_max_tip.OUTPUT_NAME, "max_tip"),
}
