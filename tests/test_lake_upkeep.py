"""Tests for small-file compaction and the curation pipeline."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from fareloom.plans.lake import compaction, curation
from fareloom.sources.schemas import TRIP_COLUMNS
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    count_scanned_rows,
    read_parquet_rows,
    trip,
    update,
    write_source,
    write_table,
    zone,
)

FILES_PER_PARTITION = {
    "007": 6,
    "a b%3A+": 2,
    "__HIVE_DEFAULT_PARTITION__": 2,
    "tidy": 1,
}


@pytest.fixture
def fragmented(output_dir):
    table_path = Path(output_dir, compaction.DEFAULT_TABLE)
    for partition, file_count in FILES_PER_PARTITION.items():
        for i in range(file_count):
            records = [trip(), trip(None, vendorid=i)] * 10
            write_table(
                table_path / f"kind={partition}" / f"part-{i}.parquet", "trips", records
            )
    return table_path


def read_partitioned_rows(table_path):
    return [
        (partition, *row)
        for partition in FILES_PER_PARTITION
        for row in read_parquet_rows(table_path / f"kind={partition}")
    ]


def test_compaction_rewrites_only_partitions_above_target_file_count(
    spark, fragmented, output_dir
):
    rows_before = read_partitioned_rows(fragmented)
    tidy_mtimes = get_file_mtimes(fragmented / "kind=tidy")
    target_bytes = 3 * next(iter(tidy_mtimes)).stat().st_size + 500
    summary_df = compaction.run(spark, {}, output_dir, target_bytes=target_bytes)

    assert_same_rows(
        collect_rows(summary_df, "folder", "row_count", "files_before", "files_after"),
        [("007", 120, 6, 2), ("a b:+", 40, 2, 1), (None, 40, 2, 1), ("tidy", 20, 1, 1)],
    )
    assert_same_rows(read_partitioned_rows(fragmented), rows_before)
    assert get_file_mtimes(fragmented / "kind=tidy") == tidy_mtimes
    assert len(read_parquet_rows(Path(output_dir, compaction.OUTPUT_NAME))) == 5
    assert read_parquet_rows(fragmented / compaction.STAGED_ROWS_PATH) == []


def test_compaction_recovers_interrupted_commit_on_next_run(spark, fragmented):
    rows_before = read_partitioned_rows(fragmented)
    failing_publish = patch.object(
        compaction, "_publish_staged", side_effect=[None, InterruptedError]
    )
    with failing_publish, pytest.raises(InterruptedError):
        compaction.compact(spark, str(fragmented))
    shutil.rmtree(fragmented / "kind=007")

    compaction.compact(spark, str(fragmented))
    assert_same_rows(read_partitioned_rows(fragmented), rows_before)


def test_curation_reports_totals_for_each_stage(spark, tmp_path, output_dir):
    duplicated, withdrawn, disputed, invalid = (trip(seconds=600 + n) for n in range(4))
    trips = [duplicated, duplicated, withdrawn, invalid | {"trip_distance": 0.0}]
    trips += [
        disputed,
        disputed | {"trip_distance": 900.0},
        disputed | {"total_amount": -12.0},
    ]
    archived_line = ",".join(map(str, trip("2024-02-05 10:00").values()))
    # The last line is intentionally malformed.
    lines = [",".join(TRIP_COLUMNS), archived_line, "1,2"]
    source = write_source(
        tmp_path / "raw",
        trips=trips,
        zones=[zone("1"), zone("2")],
        trip_updates=[update(1, "2024-06-02", withdrawn, withdrawn=True)],
        trip_lines=[
            {"line_id": n, "file_name": "f", "line_text": line}
            for n, line in enumerate(lines)
        ],
    )
    june_totals = {
        "delivered": (7, 60),
        "updated": (6, 48),
        "deduplicated": (5, 36),
        "netted": (3, 36),
    }
    expected = [
        row
        for stage, (count, revenue) in (june_totals | {"published": (2, 24)}).items()
        for row in (
            (stage, date(2024, 6, 1), count, revenue),
            (stage, date(2024, 2, 1), 1, 12),
        )
    ]
    assert_same_rows(collect_rows(curation.run(spark, source, output_dir)), expected)

    curated_dir = Path(output_dir, curation.OUTPUT_NAME)
    assert {
        len(row) for row in read_parquet_rows(curated_dir / curation.PUBLISHED_PATH)
    } == {len(TRIP_COLUMNS)}
    assert read_parquet_rows(curated_dir / curation.REJECTED_TRIPS_PATH, "reasons") == [
        ("bad_distance",)
    ]
    assert read_parquet_rows(curated_dir / curation.MALFORMED_LINES_PATH, "status") == [
        ("field_count",)
    ]
    assert read_parquet_rows(curated_dir / "q3_revenue_by_borough.parquet") == [
        ("North", Decimal("36.00"), 3)
    ]


def test_curation_shares_scans_between_stages(spark, tmp_path, output_dir):
    trips = [trip(seconds=600 + n) for n in range(1000)] + [trip(total_amount=-12.0)]
    source = write_source(tmp_path / "raw", trips=trips, zones=[zone("1"), zone("2")])
    scanned_rows = count_scanned_rows(
        spark, lambda: curation.run(spark, source, output_dir)
    )
    # Two scans to deduplicate, two to net reversals, five for the reports and three for stage totals.
    assert len(trips) < scanned_rows < 12.5 * len(trips)


def test_invalid_trips_are_counted_in_every_stage_except_published(
    spark, tmp_path, output_dir
):
    all_null = dict.fromkeys(TRIP_COLUMNS)
    nan_amount = trip("2024-05-06", total_amount=float("nan"))
    charge = trip(vendorid=None)
    reversal = charge | {"total_amount": -12.0}
    zero_distance = charge | {"trip_distance": 0.0}
    trips = [all_null, nan_amount, charge, reversal, zero_distance] * 2 + [
        charge | {"trip_distance": None}
    ]
    source = write_source(
        tmp_path / "raw", trips=trips, zones=[zone("1"), zone("1"), zone("2")]
    )
    stage_counts = {"delivered": 2, "updated": 2, "deduplicated": 1, "netted": 1}
    june_totals = {
        "delivered": (7, 36),
        "updated": (7, 36),
        "deduplicated": (4, 24),
        "netted": (2, 24),
    }
    expected = [
        *((stage, None, count, 0) for stage, count in stage_counts.items()),
        *((stage, date(2024, 5, 1), count, 0) for stage, count in stage_counts.items()),
        *((stage, date(2024, 6, 1), *totals) for stage, totals in june_totals.items()),
        ("published", date(2024, 6, 1), 1, 12),
    ]
    assert_same_rows(collect_rows(curation.run(spark, source, output_dir)), expected)
    rejected_rows = read_parquet_rows(
        Path(output_dir, curation.OUTPUT_NAME, curation.REJECTED_TRIPS_PATH)
    )
    assert [len(row) for row in rejected_rows] == [len(TRIP_COLUMNS) + 1] * 3
