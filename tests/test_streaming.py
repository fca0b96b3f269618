"""Tests for all streaming jobs on shared micro-batches, with restarts and a replayed batch."""

import os
import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fareloom.functions.clock import Period
from fareloom.jobs import STREAM_JOBS, start_stream
from fareloom.streaming import (
    busy_spells,
    fare_windows,
    latest_versions,
    live_long_trips,
    live_revenue,
    live_validation,
    max_tip_trips,
    update_delays,
)
from fareloom.streaming.runner import CHECKPOINT_FOLDER
from tests.support import (
    assert_same_rows,
    at,
    write_corrupt_file,
    collect_rows,
    trip,
    update,
    write_table,
    zone,
)

GROUP_TRIP = trip(
    "2024-06-02 23:50", passenger_count=3, trip_distance=6.0, tip_amount=5.0
)
RIDE = trip("2024-06-01 10:00")
OTHER_RIDE = trip("2024-05-20 10:00")
UNDATED_RIDE = trip(None)

# The second batch merges two sessions across a week boundary, ties one day's max tip and exceeds
# another's, redelivers an update, and includes an older and a newer update for withdrawn trips.
MICRO_BATCHES = [
    {
        "trips": [GROUP_TRIP, trip("2024-06-03 00:10"), trip(None, dolocationid=9)],
        "trip_updates": [
            update(5, "2024-06-02 10:10:00", RIDE, withdrawn=True),
            update(5, "2024-06-02 10:10:00", RIDE, withdrawn=True),
            update(6, "2024-06-02 11:00:00", OTHER_RIDE, withdrawn=True),
        ],
    },
    {
        "trips": [
            GROUP_TRIP,
            trip(
                "2024-06-03 00:00", fare_amount=20.0, tip_amount=3.0, total_amount=None
            ),
            trip("2003-01-01 00:00", fare_amount=None, tip_amount=None),
        ],
        "trip_updates": [
            update(5, "2024-06-02 10:10:00", RIDE, withdrawn=True),
            update(9, "2024-06-01 10:09:00", RIDE),
            update(7, "2024-06-02 11:00:00", OTHER_RIDE),
            update(8, "2024-06-03 00:00:00", UNDATED_RIDE),
        ],
    },
    {"trips": [], "trip_updates": []},
]
REPLAYED_BATCH = 1


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    source = {
        table: str(base_dir / table) for table in ("trips", "trip_updates", "zones")
    }
    write_table(
        source["zones"], "zones", [zone("1"), zone("2", "South"), zone("02", None)]
    )
    output_dir = str(base_dir / "output")

    def run_all_streams():
        for query in [
            start_stream(spark, name, source, output_dir) for name in STREAM_JOBS
        ]:
            query.awaitTermination()

    for batch_id, batch in enumerate(MICRO_BATCHES):
        for table, records in batch.items():
            file = Path(source[table], f"{batch_id}.parquet")
            write_table(file, table, records)
            # Backdate each file so that its mtime is a month older than the previous batch's.
            mtime = at("2024-09-01").timestamp() - batch_id * 30 * 86_400
            os.utime(file, (mtime, mtime))
        run_all_streams()
        if batch_id == REPLAYED_BATCH:
            # Simulate a crash between writing the batch output and committing it to the checkpoint.
            for checkpoint_dir in Path(output_dir, CHECKPOINT_FOLDER).iterdir():
                (checkpoint_dir / "commits" / str(batch_id)).unlink()
                (checkpoint_dir / "commits" / f".{batch_id}.crc").unlink()
            run_all_streams()
    return output_dir


def test_long_trips_are_emitted_once_per_input_row(spark, output):
    assert (
        collect_rows(live_long_trips.result(spark, output))
        == [(*GROUP_TRIP.values(), 10)] * 2
    )


def test_each_trip_is_either_valid_or_quarantined(spark, output):
    assert live_validation.result(spark, output, "valid").count() == 3
    reasons = collect_rows(live_validation.result(spark, output), "reasons")
    expected = [
        "bad_amount",
        "missing_time,unknown_location",
        "out_of_period,bad_amount",
    ]
    assert sorted(text for (text,) in reasons) == expected


def test_revenue_counts_each_batch_exactly_once(spark, output):
    expected = [("South", Decimal("48.00"), 5), (None, Decimal("48.00"), 5)]
    assert_same_rows(collect_rows(live_revenue.result(spark, output)), expected)


def test_late_trips_are_added_to_their_windows(spark, output):
    assert_same_rows(
        collect_rows(
            fare_windows.result(spark, output),
            "window_start",
            "trip_count",
            "average_fare",
        ),
        [
            (at("2002-12-31 23:30"), 1, None),
            (at("2003-01-01 00:00"), 1, None),
            (at("2024-06-02 23:00"), 2, 10.0),
            (at("2024-06-02 23:30"), 4, 12.5),
            (at("2024-06-03 00:00"), 2, 15.0),
        ],
    )


def test_stream_fails_on_existing_output_without_its_checkpoint(
    spark, output, output_dir
):
    shutil.copytree(
        output, output_dir, ignore=shutil.ignore_patterns(CHECKPOINT_FOLDER)
    )
    source = {table: str(Path(output).with_name(table)) for table in ("trips", "zones")}
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_stream(
            spark, "stream_zone_fare_windows", source, output_dir
        ).awaitTermination()


def test_max_tip_trips_drops_superseded_rows_and_keeps_ties(spark, output):
    assert_same_rows(
        collect_rows(max_tip_trips.result(spark, output), "trip_date", "tip_amount"),
        [(date(2024, 6, 2), 5.0), (date(2024, 6, 2), 5.0), (date(2024, 6, 3), 3.0)],
    )


def test_late_trip_merges_two_sessions(spark, output):
    assert_same_rows(
        collect_rows(busy_spells.result(spark, output)),
        [
            (1, at("2003-01-01"), at("2003-01-01"), 1),
            (1, at("2024-06-02 23:50"), at("2024-06-03 00:10"), 4),
        ],
    )


def test_batch_prunes_unaffected_weeks_and_updates_multi_week_session(spark, tmp_path):
    source = {"trips": str(tmp_path / "landing")}
    output_dir = str(tmp_path / "output")

    def ingest_batch(file_name, pickups):
        write_table(Path(source["trips"], file_name), "trips", map(trip, pickups))
        start_stream(
            spark, "stream_zone_busy_spells", source, output_dir
        ).awaitTermination()

    session_pickups = [
        at("2024-06-01") + timedelta(minutes=10 * step) for step in range(21 * 144 + 1)
    ]
    ingest_batch("first.parquet", ["2024-04-10", *session_pickups])
    april_partition = Path(output_dir, busy_spells.OUTPUT_NAME, "week=2024-04-08")
    write_corrupt_file(april_partition)
    ingest_batch("second.parquet", ["2003-01-01", "2024-06-05 12:01"])

    shutil.rmtree(april_partition)
    assert_same_rows(
        collect_rows(
            busy_spells.result(spark, output_dir),
            "first_pickup",
            "last_pickup",
            "trip_count",
        ),
        [
            (at("2003-01-01"), at("2003-01-01"), 1),
            (at("2024-06-01"), at("2024-06-22"), 3026),
        ],
    )


def test_only_newer_update_restores_withdrawn_trip(spark, output):
    assert_same_rows(
        collect_rows(
            latest_versions.result(spark, output),
            "update_id",
            "withdrawn",
            "version_count",
        ),
        [(5, True, 2), (7, False, 2), (8, False, 1)],
    )


def test_each_update_is_written_once_to_timely_or_late_table(spark, output):
    for table, expected_ids in (
        (update_delays.TIMELY_NAME, [5, 8, 9]),
        (update_delays.LATE_NAME, [6, 7]),
    ):
        updates_df = spark.read.parquet(f"{output}/{table}")
        assert_same_rows(
            collect_rows(updates_df, "update_id"),
            [(update_id,) for update_id in expected_ids],
        )
    assert_same_rows(
        collect_rows(update_delays.result(spark, output)),
        [
            (date(2024, 6, 1), 1, 1, 0, -60),
            (date(2024, 6, 2), 1, 3, 2, 13 * 86_400 + 3000),
            (date(2024, 6, 3), 1, 1, 0, None),
        ],
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, output_dir):
    source = {table: str(tmp_path / table) for table in ("trips", "zones")}
    write_table(source["zones"], "zones", [zone("1"), zone("2")])
    Path(source["trips"]).mkdir()
    options = {"every_seconds": 1, "period": Period.parse("2025-01-01:2025-01-31")}

    query = start_stream(spark, "stream_validate_trips", source, output_dir, **options)
    try:
        for file_count in (1, 2):
            tmp_file = tmp_path / f"{file_count}.parquet"
            write_table(tmp_file, "trips", [trip("2025-01-15"), trip("2024-06-01")])
            tmp_file.rename(Path(source["trips"], tmp_file.name))
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                live_validation.result(spark, output_dir, "valid").count() == file_count
            )
    finally:
        query.stop()
