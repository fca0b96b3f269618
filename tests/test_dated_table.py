"""Tests for partition overwrites and crash recovery in DatePartitionedTable."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from fareloom.functions.trips import PICKUP_TIME
from fareloom.sinks.dated_table import STAGED_MARKER, DatePartitionedTable
from fareloom.sources.schemas import TRIP_SCHEMA
from tests.support import get_file_mtimes, create_dataframe, collect_rows, trip

PICKUPS = {1: "2024-06-03", 2: "2024-06-09 23:59", 3: "2024-06-10", 4: None}


@pytest.fixture
def table(spark, output_dir):
    weekly_table = DatePartitionedTable(
        spark, output_dir, TRIP_SCHEMA, PICKUP_TIME, "week"
    )
    weekly_table.replace(
        create_dataframe(
            spark, "trips", [trip(time, vendorid=n) for n, time in PICKUPS.items()]
        )
    )
    return weekly_table


def collect_vendor_ids(trips_df):
    return sorted(vendor_id for (vendor_id,) in collect_rows(trips_df, "vendorid"))


def offset_vendor_ids(trips_df):
    return trips_df.withColumn("vendorid", col("vendorid") + 10)


def test_unwritten_table_reads_as_empty(spark, output_dir):
    table = DatePartitionedTable(spark, output_dir, TRIP_SCHEMA, PICKUP_TIME, "day")
    assert (
        collect_vendor_ids(table.read())
        == collect_vendor_ids(table.read(["2024-06-03"]))
        == []
    )
    assert table.recover() is None


def test_partition_read_and_partition_filter_return_same_rows(table):
    assert set(table.partitions_of(table.read())) == {"2024-06-03", "2024-06-10", None}
    partitions = ["2024-06-03", "2030-01-07", None]
    assert collect_vendor_ids(table.read(partitions)) == [1, 2, 4]
    assert collect_vendor_ids(table.read().filter(table.falls_in(partitions))) == [
        1,
        2,
        4,
    ]


def test_write_casts_columns_to_table_schema(spark, table):
    trips_df = create_dataframe(spark, "trips", [trip("2024-06-09 23:59")])
    table.replace(
        trips_df.withColumn(PICKUP_TIME, col(PICKUP_TIME).cast("timestamp_ltz"))
    )
    assert collect_rows(table.read()) == collect_rows(trips_df)


def test_rewrite_overwrites_or_empties_only_target_partitions(table):
    untouched_partition = Path(table.location, "week=2024-06-10")
    mtimes_before = get_file_mtimes(untouched_partition)
    table.rewrite(
        offset_vendor_ids(table.read(["2024-06-03"])), ["2024-06-03", None], "first"
    )
    assert collect_vendor_ids(table.read()) == [3, 11, 12]
    assert get_file_mtimes(untouched_partition) == mtimes_before
    assert table.recover() == "first"


def test_recover_completes_interrupted_commit_without_data_loss(table):
    def delete_partition_and_fail(_df, **_options):
        shutil.rmtree(Path(table.location, "week=2024-06-03"))
        raise InterruptedError

    failing_overwrite = patch.object(
        DatePartitionedTable, "overwrite", side_effect=delete_partition_and_fail
    )
    with failing_overwrite, pytest.raises(InterruptedError):
        table.rewrite(
            offset_vendor_ids(table.read(["2024-06-03"])), ["2024-06-03"], "first"
        )

    assert table.recover() == "first"
    assert collect_vendor_ids(table.read()) == [3, 4, 11, 12]


def test_recover_ignores_change_with_truncated_marker(table):
    # Simulate a truncated marker file.
    Path(table.location, STAGED_MARKER).write_text('{"id": "first", "partit')
    assert table.recover() is None
    assert collect_vendor_ids(table.read()) == [1, 2, 3, 4]
