"""Tests for merging late-arriving updates into the trip table and the daily report."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fareloom.functions.clock import Period
from fareloom.jobs import run_job
from fareloom.plans.lake import daily_staging, daily_totals, trip_merge
from fareloom.sinks.dated_table import DatePartitionedTable
from fareloom.sources.tables import read_trips
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    write_corrupt_file,
    collect_rows,
    count_scanned_rows,
    trip,
    update,
    write_source,
    zone,
)

MONDAY, TUESDAY, FRIDAY = (trip(f"2024-05-{day} 10:00") for day in ("06", "07", "10"))


@pytest.fixture
def table(spark, output_dir):
    target_table = trip_merge.trip_table(spark, output_dir)
    trip_merge.initialize_trip_table(
        target_table,
        create_dataframe(spark, "trips", [MONDAY, MONDAY, TUESDAY, FRIDAY]),
    )
    return target_table


def merge(table, *updates):
    trip_merge.merge_updates(
        table, create_dataframe(table.spark, "trip_updates", updates)
    )


def collect_tips(table):
    return collect_rows(table.read(), "tip_amount", "update_id")


def test_merge_ignores_stale_out_of_order_updates(table):
    friday_partition = Path(table.location, "pickup_day=2024-05-10")
    mtimes_before = get_file_mtimes(friday_partition)
    merge(
        table,
        update(1, "2024-06-02", MONDAY | {"tip_amount": 7.0}),
        update(2, "2024-06-02", TUESDAY, withdrawn=True),
    )
    merge(table, update(3, "2024-06-01", MONDAY), update(4, "2024-06-01", TUESDAY))
    assert_same_rows(collect_tips(table), [(7.0, 1), (2.0, None)])
    assert get_file_mtimes(friday_partition) == mtimes_before


def test_interrupted_merge_can_be_retried(table):
    undated_trip = trip(None, tip_amount=9.0)
    updates = [update(1, "2024-06-02", MONDAY), update(2, "2024-06-02", undated_trip)]
    failing_overwrite = patch.object(
        DatePartitionedTable, "overwrite", side_effect=InterruptedError
    )
    with failing_overwrite, pytest.raises(InterruptedError):
        merge(table, *updates)
    merge(table, *updates)
    assert_same_rows(
        collect_tips(table), [(2.0, 1), (9.0, 2), (2.0, None), (2.0, None)]
    )


def test_merge_scans_affected_partitions_once_to_stage_and_once_to_publish(table):
    trips = [trip(seconds=600 + n) for n in range(1000)]
    updates = [
        update(update_id, "2024-06-02", record)
        for update_id, record in enumerate(trips[:10])
    ]
    trip_merge.initialize_trip_table(
        table, create_dataframe(table.spark, "trips", trips)
    )
    scanned_rows = count_scanned_rows(table.spark, lambda: merge(table, *updates))
    assert len(trips) < scanned_rows <= 2 * len(trips) + 8 * len(updates)


def test_merge_handles_empty_undated_and_redelivered_batches(table):
    merge(table)
    upsert = update(1, "2024-06-02", trip(None, vendorid=None, tip_amount=9.0))
    merge(table, upsert, upsert)
    assert_same_rows(collect_tips(table), [(9.0, 1), *[(2.0, None)] * 4])

    merge(
        table,
        upsert,
        update(2, "2024-06-03", trip(None, vendorid=None), withdrawn=True),
    )
    assert_same_rows(collect_tips(table), [(2.0, None)] * 4)
    log_files = get_file_mtimes(Path(table.location, trip_merge.LOG_FOLDER))
    assert sum(pq.read_metadata(file).num_rows for file in log_files) == 2


@pytest.mark.parametrize("job", [trip_merge.run_merge, daily_totals.run_refresh])
def test_incremental_jobs_require_existing_table(spark, odd_source, output_dir, job):
    with pytest.raises(FileNotFoundError):
        job(spark, odd_source, output_dir)
    assert not Path(output_dir).exists()


def test_refresh_rewrites_only_updated_partitions_and_is_idempotent(
    spark, tmp_path, output_dir
):
    high_tip_trip = trip("2024-05-06 11:00", tip_amount=50.0)
    source = write_source(
        tmp_path,
        trips=[MONDAY, high_tip_trip, TUESDAY, FRIDAY],
        trip_updates=[
            update(1, "2024-05-31 23:59:59", FRIDAY | {"tip_amount": 3.0}),
            update(2, "2024-06-01", high_tip_trip, withdrawn=True),
            update(3, "2024-06-01", TUESDAY, withdrawn=True),
        ],
    )
    expected = [
        (date(2024, 5, 6), 1, Decimal("12.00"), 2.0, True),
        (date(2024, 5, 10), 1, Decimal("12.00"), 3.0, False),
    ]
    assert_same_rows(
        collect_rows(daily_totals.run(spark, source, output_dir)), expected
    )

    friday_partition = Path(output_dir, daily_totals.OUTPUT_NAME, "day=2024-05-10")
    mtimes_before = get_file_mtimes(friday_partition)
    assert_same_rows(
        collect_rows(daily_totals.run_refresh(spark, source, output_dir)), expected
    )
    assert get_file_mtimes(friday_partition) == mtimes_before


def test_multi_pass_merge_leaves_no_duplicate_data_on_disk(table):
    trips = [MONDAY, TUESDAY, trip(None)]
    updates = [
        update(update_id, "2024-06-02", record)
        for update_id, record in enumerate(trips)
    ]
    updates_df = create_dataframe(table.spark, "trip_updates", updates)
    trip_merge.merge_updates(table, updates_df, messages_per_pass=2)

    assert_same_rows(collect_tips(table), [(2.0, 0), (2.0, 1), (2.0, 2), (2.0, None)])
    data_files = [
        file for file in get_file_mtimes(table.location) if "_merged" not in file.parts
    ]
    assert sum(pq.read_metadata(file).num_rows for file in data_files) == 4


def test_reports_run_on_staged_and_merged_table(spark, tmp_path, output_dir):
    group_trip = MONDAY | {
        "passenger_count": 3,
        "trip_distance": 6.0,
        "tip_amount": 7.0,
    }
    raw_dir = write_source(
        tmp_path / "raw",
        trips=[MONDAY, FRIDAY],
        zones=[zone("1"), zone("2", "South")],
        trip_updates=[update(1, "2024-06-02", group_trip)],
    )
    source = {
        table: f"{raw_dir}/{table}.parquet" for table in ("zones", "trip_updates")
    }
    daily_staging.run(spark, raw_dir, output_dir)
    staged_source = source | {"trips": f"{output_dir}/{daily_staging.OUTPUT_NAME}"}
    trip_merge.run(spark, staged_source, output_dir)
    merged_source = source | {"trips": f"{output_dir}/{trip_merge.OUTPUT_NAME}"}

    expected = {
        "LongTrips": [(*group_trip.values(), 1, 10)],
        "AvgFareByZone": [("Docks", "North", 10.0)],
        "AmountsPerBorough": [("South", Decimal("24.00"), 2)],
        "MaxTipPerDay": [(date(2024, 5, 6), 7.0), (date(2024, 5, 10), 2.0)],
    }
    for job, expected_rows in expected.items():
        assert_same_rows(
            collect_rows(run_job(spark, job, merged_source, output_dir)), expected_rows
        )

    write_corrupt_file(Path(merged_source["trips"], "pickup_day=2024-05-10"))
    monday_df = read_trips(spark, merged_source, Period.parse("2024-05-06:2024-05-06"))
    assert collect_rows(monday_df, "tip_amount") == [(7.0,)]


def test_refresh_prunes_unaffected_trip_partitions(spark, tmp_path, output_dir):
    correction = update(1, "2024-06-02", FRIDAY | {"tip_amount": 3.0})
    raw_dir = write_source(
        tmp_path / "raw", trips=[MONDAY, FRIDAY], trip_updates=[correction]
    )
    daily_staging.run(spark, raw_dir, output_dir)
    staged_path = f"{output_dir}/{daily_staging.OUTPUT_NAME}"
    source = {"trips": staged_path, "trip_updates": f"{raw_dir}/trip_updates.parquet"}
    daily_totals.run(spark, source, output_dir)

    write_corrupt_file(Path(staged_path, "pickup_day=2024-05-06"))
    report_df = daily_totals.run_refresh(spark, source, output_dir)
    assert_same_rows(
        collect_rows(report_df, "max_tip", "refreshed"), [(2.0, False), (3.0, True)]
    )
