"""Tests for interrupting and resuming the pipeline from staging through the reports."""

from itertools import islice
from pathlib import Path

from fareloom.plans.reports import daily_max_tip
from fareloom.plans.reports.full_refresh import run_refresh_steps, summarize_reports
from tests.support import assert_same_rows, collect_rows, trip, write_source, zone


def test_restart_runs_only_steps_with_missing_corrupt_or_stale_output(
    spark, tmp_path, output_dir
):
    group_trip = trip(passenger_count=3, trip_distance=6.0)
    tables = {"trips": [group_trip], "zones": [zone("1"), zone("2")]}
    source = write_source(tmp_path / "data", **tables)

    def refresh(stop_after=None):
        return list(islice(run_refresh_steps(spark, source, output_dir), stop_after))

    assert refresh(stop_after=3) == ["Staging", "LongTrips", "AvgFareByZone"]
    assert refresh() == ["AmountsPerBorough", "MaxTipPerDay"]

    # Simulate a partially written Parquet file.
    Path(output_dir, daily_max_tip.OUTPUT_NAME, "part-99999.parquet").write_text("PAR1")
    assert refresh() == ["MaxTipPerDay"]
    assert_same_rows(
        collect_rows(summarize_reports(spark, output_dir)),
        [
            ("q1_long_trips", 1, 10.0),
            ("q2_avg_fare_by_zone", 1, 10.0),
            ("q3_revenue_by_borough", 1, 12.0),
            ("q4_max_tip_per_day", 1, 2.0),
        ],
    )

    write_source(source, **tables | {"trips": [trip()]})
    assert refresh(stop_after=2) == ["Staging", "LongTrips"]
