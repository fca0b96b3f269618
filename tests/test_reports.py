"""Tests for the standard reports and their written and printed output, using handcrafted trips."""

import random
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fareloom.plans.reports import (
    borough_revenue,
    daily_max_tip,
    long_trips,
    steps,
    zone_fares,
)
from fareloom.session import temporary_settings
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
    trip,
    write_source,
)

# vendorid serves as a row number here.
FIELDS = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
RECORDS = [
    ("2024-06-01 10:00:00", 119, (1, 3, 6.0, 1, 2, 10.0, 5.0, 15.0)),
    ("2024-06-01 10:00:00", -119, (2, 3, 6.0, 2, 3, 20.0, 5.0, 25.005)),
    ("2024-06-01 23:59:59", 1801, (3, 2, 5.0, 3, 264, 30.0, None, None)),
    ("2024-06-02 00:00:00", None, (4, 5, 9.0, 99, 1, 30.0, 1.0, 31.0)),
    ("2024-06-03 00:00:00", 2730, (5, None, 9.0, 265, 265, 7.0, None, 7.0)),
    (None, None, (6, 1, 9.0, None, 1, 7.0, 2.0, 9.0)),
]
ZONE_LOOKUP_CSV = """\
"LocationID","Borough","Zone","service_zone"
1,"Harbour","The Airfield Beyond The Old Harbour","Airfield"
2,"Uptown","Market","Inner"
3,"Uptown","Market","Inner"
264,"Unknown","N/A","N/A"
265,"","","N/A"
abc,"Uptown","Malformed id","Inner"
"""


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def source(request, spark, tmp_path):
    """Yield source files in the supplier's format: mixed-case column names and a CSV lookup."""
    trips = [
        trip(pickup, seconds, **dict(zip(FIELDS, values, strict=True)))
        for pickup, seconds, values in RECORDS
    ]
    write_source(tmp_path, trips=trips)
    raw_table = pq.read_table(tmp_path / "trips.parquet").rename_columns(
        {"pulocationid": "PULocationID", "dolocationid": "DOLocationID"}
    )
    pq.write_table(raw_table, tmp_path / "june.parquet")
    (tmp_path / "lookup.csv").write_text(ZONE_LOOKUP_CSV)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield {
            "trips": str(tmp_path / "june.parquet"),
            "zones": str(tmp_path / "lookup.csv"),
        }


def parse_printed_column(stdout, column_name):
    header, *rows = (
        [cell.strip() for cell in line.split("|")]
        for line in stdout.splitlines()
        if line.startswith("|")
    )
    return [row[header.index(column_name)] for row in rows]


def test_long_trips_keep_negative_and_null_durations(spark, source, output_dir):
    long_trips.run(spark, source, output_dir)
    written_rows = read_parquet_rows(
        Path(output_dir, long_trips.OUTPUT_NAME), "vendorid", "duration_minutes"
    )
    assert written_rows == [(1, 1), (2, -1), (4, None)]


def test_average_fare_groups_zones_with_same_name(spark, source, output_dir, capsys):
    zone_fares.run(spark, source, output_dir)
    assert read_parquet_rows(Path(output_dir, zone_fares.OUTPUT_NAME)) == [
        ("Market", "Uptown", 25.0),
        ("The Airfield Beyond The Old Harbour", "Harbour", 10.0),
        (None, None, 7.0),
    ]
    assert "The Airfield Beyond The Old Harbour" in parse_printed_column(
        capsys.readouterr().out, "zone"
    )


def test_revenue_rounds_once_and_counts_trips_with_null_amounts(
    spark, source, output_dir
):
    borough_revenue.run(spark, source, output_dir)
    assert read_parquet_rows(Path(output_dir, borough_revenue.OUTPUT_NAME)) == [
        ("Uptown", Decimal("40.01"), 2),
        ("Harbour", Decimal("40.00"), 2),
        (None, Decimal("7.00"), 1),
        ("Unknown", None, 1),
    ]


def test_daily_max_tip_writes_maxima_and_prints_matching_trips(
    spark, source, output_dir, capsys
):
    max_tips_df = daily_max_tip.run(spark, source, output_dir)
    assert_same_rows(
        collect_rows(max_tips_df),
        [
            (date(2024, 6, 1), 5.0),
            (date(2024, 6, 2), 1.0),
            (date(2024, 6, 3), None),
            (None, 2.0),
        ],
    )
    assert parse_printed_column(capsys.readouterr().out, "vendorid") in (
        ["1", "2", "4"],
        ["2", "1", "4"],
    )


def test_large_report_is_sorted_across_files_and_fully_overwritten(
    spark, tmp_path, capsys
):
    durations = random.Random(1).choices([*range(-5, 400), *[30] * 200], k=2000)
    trips = [
        trip(seconds=60 * minutes, passenger_count=3, trip_distance=9.0)
        for minutes in durations
    ]
    report_dir = tmp_path / "output" / long_trips.OUTPUT_NAME
    expected = sorted(durations, reverse=True)

    with temporary_settings(spark, LARGE_SCALE_CONF):
        long_trips.run(
            spark, write_source(tmp_path / "many", trips=trips), str(report_dir.parent)
        )
    assert len(list(report_dir.glob("part-*"))) > 1
    assert read_parquet_rows(report_dir, "duration_minutes") == [
        (minutes,) for minutes in expected
    ]
    printed_durations = parse_printed_column(
        capsys.readouterr().out, "duration_minutes"
    )
    assert printed_durations == [str(minutes) for minutes in expected[:20]]

    long_trips.run(
        spark, write_source(tmp_path / "one", trips=trips[:1]), str(report_dir.parent)
    )
    assert read_parquet_rows(report_dir, "duration_minutes") == [(durations[0],)]


def test_max_tip_trips_are_returned_and_printed_in_date_order(spark, tmp_path, capsys):
    days = [f"2024-05-{day:02d}" for day in range(1, 31)]
    source = write_source(
        tmp_path, trips=map(trip, random.Random(8).sample(days, len(days)))
    )
    with temporary_settings(spark, LARGE_SCALE_CONF):
        rows = collect_rows(steps.max_tip_trips_by_date(spark, source), "trip_date")
        daily_max_tip.run_trips(spark, source)
    assert [str(day) for (day,) in rows] == days
    assert (
        re.findall(r"(2024-05-\d\d)\|$", capsys.readouterr().out, re.MULTILINE)
        == days[:20]
    )
