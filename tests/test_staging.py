"""Tests for staging files in the data lake and reading them back unchanged."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from fareloom.functions.clock import Period
from fareloom.plans.lake import (
    csv_archive,
    daily_staging,
    lookup_refresh,
    raw_staging,
    reconciliation,
    trip_sample,
    zone_edition,
)
from fareloom.plans.reports import borough_revenue
from fareloom.session import temporary_settings
from fareloom.sources.deliveries import read_deliveries
from fareloom.sources.schemas import TRIP_SCHEMA, conform_to_schema
from fareloom.sources.tables import read_table, read_trips, read_zones
from fareloom.sources.zone_csv import parse_zone_lines
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    collect_rows,
    read_parquet_rows,
    trip,
    write_source,
    write_table,
    zone,
)


def test_staging_is_idempotent_and_preserves_unrelated_files(spark, tmp_path):
    edge_case_zones = [
        zone(" 1 ", 'say "hi", twice', "two\nlines", "back\\slash"),
        zone(*[None] * 4),
    ]
    tables = odd_tables.build_edge_case_tables() | {
        "zones": [*odd_tables.ZONES, *edge_case_zones]
    }
    source = write_source(tmp_path / "raw", **tables)
    lake_dir = tmp_path / "new" / "lake"

    raw_staging.stage(spark, source, str(lake_dir))
    (lake_dir / "notes.txt").write_text("kept")
    manifest_df = raw_staging.run(spark, source, str(lake_dir))

    staged_source = raw_staging.get_staged_source(str(lake_dir))
    expected = []
    for name, reader in (("trips", read_trips), ("zones", read_zones)):
        assert_same_rows(
            collect_rows(reader(spark, staged_source)),
            collect_rows(reader(spark, source)),
        )
        sizes = [file.stat().st_size for file in get_file_mtimes(staged_source[name])]
        file_format = raw_staging.FORMATS[name]
        expected.append((name, file_format, len(tables[name]), len(sizes), sum(sizes)))
    assert_same_rows(collect_rows(manifest_df), expected)
    assert (lake_dir / "notes.txt").read_text() == "kept"


def test_missing_or_overlapping_source_leaves_lake_unchanged(
    spark, odd_source, output_dir
):
    raw_staging.stage(spark, odd_source, output_dir)
    mtimes_before = get_file_mtimes(output_dir)

    incomplete_source = {
        "trips": f"{odd_source}/trips.parquet",
        "zones": f"{odd_source}/absent.csv",
    }
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        raw_staging.stage(spark, incomplete_source, output_dir)
    with pytest.raises(ValueError, match="its own source"):
        raw_staging.stage(
            spark, raw_staging.get_staged_source(f"file://{output_dir}"), output_dir
        )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_trips_are_partitioned_by_day_and_pruned_by_period(spark, tmp_path, output_dir):
    first = at("2024-04-01")
    last = at("2024-06-30 23:59:59.999999")
    out_of_period = at("2024-07-01")
    source = write_source(
        tmp_path, trips=map(trip, [first, first, last, out_of_period, None])
    )

    summary_df = daily_staging.run(spark, source, output_dir)
    assert_same_rows(
        collect_rows(summary_df),
        [
            ("2024-04-01", 2, first, first, 1),
            ("2024-06-30", 1, last, last, 1),
            ("outside", 1, out_of_period, out_of_period, 1),
            ("unknown", 1, None, None, 1),
        ],
    )
    table_path = Path(output_dir, daily_staging.OUTPUT_NAME)
    # This deliberately corrupt file fails the scan unless its partition is pruned.
    (table_path / "pickup_day=unknown" / "part-99999.parquet").write_text("PAR1")
    summer_df = read_trips(
        spark, {"trips": str(table_path)}, Period.parse("2024-06-01:2024-08-31")
    )
    assert_same_rows(
        collect_rows(summer_df),
        [tuple(trip(time).values()) for time in (last, out_of_period)],
    )


def test_reconciliation_detects_days_with_source_changes(spark, tmp_path, output_dir):
    def trip_on(day, **fields):
        return trip(f"2024-06-0{day}", **fields)

    staged_and_current = {
        1: ([trip_on(1), trip_on(1, vendorid=2)], [trip_on(1, vendorid=2), trip_on(1)]),
        2: ([trip_on(2)], [trip_on(2, tip_amount=2.01)]),
        3: ([trip_on(3)] * 2, [trip_on(3, vendorid=2)] * 2),
        4: (
            [trip_on(4, extra=1.0, mta_tax=None)],
            [trip_on(4, extra=None, mta_tax=1.0)],
        ),
        5: ([trip_on(5)], []),
    }
    snapshots = zip(*staged_and_current.values(), strict=True)
    for job, snapshot in zip((daily_staging, reconciliation), snapshots, strict=True):
        source = write_source(
            tmp_path, trips=[record for day in snapshot for record in day]
        )
        result_df = job.run(spark, source, output_dir)
    identical_by_day = {
        date.day: identical
        for date, identical in collect_rows(result_df, "trip_date", "identical")
    }
    assert identical_by_day == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_reconciliation_reports_missing_table_and_row_in_wrong_partition(
    spark, tmp_path, output_dir
):
    source = write_source(tmp_path, trips=[trip("2024-06-01")])
    metric_cols = ("source_rows", "staged_rows", "misfiled_rows", "identical")
    assert collect_rows(
        reconciliation.run(spark, source, output_dir), *metric_cols
    ) == [(1, 0, 0, False)]

    wrong_partition = Path(
        output_dir, daily_staging.OUTPUT_NAME, "pickup_day=2024-06-02"
    )
    write_table(wrong_partition / "part-0.parquet", "trips", [trip("2024-06-01")])
    assert collect_rows(
        reconciliation.run(spark, source, output_dir), *metric_cols
    ) == [(1, 1, 1, False)]


def test_listing_includes_every_staged_file(spark, tmp_path, output_dir):
    source = write_source(tmp_path, trips=[trip()] * 150, zones=[zone("1")])
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        raw_staging.run(spark, source, output_dir)

    staged_paths = raw_staging.get_staged_source(output_dir).values()
    sizes = {
        file.name: file.stat().st_size
        for path in staged_paths
        for file in get_file_mtimes(path)
    }
    listing = read_parquet_rows(
        Path(output_dir, raw_staging.LISTING_NAME), "path", "size_bytes"
    )
    assert len(sizes) == 151
    assert {Path(path).name: size for path, size in listing} == sizes


def test_sample_is_independent_of_file_name(spark, small_source, tmp_path):
    renamed_path = shutil.copy(
        Path(small_source, "trips.parquet"), tmp_path / "other_name.parquet"
    )
    original_df, renamed_df = (
        trip_sample.run(spark, s) for s in (small_source, {"trips": str(renamed_path)})
    )
    assert_same_rows(collect_rows(renamed_df), collect_rows(original_df))


def test_lossy_cast_is_recorded_or_raises(spark):
    raw_df = spark.createDataFrame([(2.0,), (2.7,)], "passenger_count double")
    assert collect_rows(
        conform_to_schema(raw_df, TRIP_SCHEMA, "unfit"), "passenger_count", "unfit"
    ) == [
        (2, None),
        (None, '{"passenger_count":2.7}'),
    ]
    with pytest.raises(SparkRuntimeException, match="passenger_count cannot hold 2.7"):
        conform_to_schema(raw_df, TRIP_SCHEMA).collect()


def test_delivery_columns_match_by_name_regardless_of_case_order_and_type(
    spark, tmp_path
):
    april = {"VendorID": [1], "passenger_count": [2.0], "remark": ["dropped"]}
    may = {
        "PASSENGER_COUNT": pa.array([3], pa.int8()),
        "vendorid": [2**40],
        "Airport_fee": [1.75],
    }
    pq.write_table(pa.table(april), tmp_path / "april.parquet")
    pq.write_to_dataset(pa.table(may), tmp_path / "may")

    trips_df = read_deliveries(spark, {"deliveries": str(tmp_path)})
    assert trips_df.drop("delivery", "unfit_values").schema == TRIP_SCHEMA
    assert_same_rows(
        collect_rows(
            trips_df,
            "delivery",
            "vendorid",
            "passenger_count",
            "airport_fee",
            "unfit_values",
        ),
        [
            ("april", 1, 2, None, None),
            ("may", None, 3, 1.75, '{"vendorid":1099511627776}'),
        ],
    )


def test_read_deliveries_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, {"deliveries": str(tmp_path)})


def test_csv_files_use_their_own_header_when_split_across_tasks(
    spark, tmp_path, output_dir
):
    (tmp_path / "a.csv").write_text("vendorid,extra\n" + "1,0.5\n" * 500)
    # The last two lines are intentionally malformed.
    (tmp_path / "b.csv").write_text("Extra,VendorID\n2.5,2\nmuch,2\n7\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_archive.read_archive(spark, {"trip_lines": f"{tmp_path}/*.csv"})

    loaded_df, quarantined_df = csv_archive.load_archive(lines_df, output_dir)
    assert_same_rows(
        collect_rows(loaded_df, "vendorid", "extra"), [(1, 0.5)] * 500 + [(2, 2.5)]
    )
    assert_same_rows(
        collect_rows(quarantined_df, "line_text", "status"),
        [("much,2", "bad_value"), ("7", "field_count")],
    )


def test_zone_version_parses_identically_from_one_file_and_multiple_parts(
    spark, odd_source, tmp_path
):
    csv_path = Path(tmp_path, "edition.csv")
    csv_path.write_text("\n".join(odd_tables.ZONE_LINES), encoding="utf-8")
    from_file_df = zone_edition.read_zone_version(spark, {"zone_lines": str(csv_path)})
    from_lines_df = parse_zone_lines(
        read_table(spark, odd_source, "zone_lines"), lines_per_file=15
    )
    assert_same_rows(collect_rows(from_lines_df), collect_rows(from_file_df))


def test_lookup_refresh_restates_report_after_interruption_and_rerun(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    raw_staging.stage(
        spark,
        write_source(tmp_path, trips=[trip()], zones=[zone("2", "Old")]),
        lake_dir,
    )
    (tmp_path / "edition.csv").write_text("id,borough\n2,New\n")
    staged_source = raw_staging.get_staged_source(lake_dir)
    source = staged_source | {"zone_lines": f"{tmp_path}/edition.csv"}

    def delete_lookup_and_fail(_df, path):
        shutil.rmtree(path)
        raise InterruptedError

    failing_write = patch.object(lookup_refresh, "replace_csv", delete_lookup_and_fail)
    with failing_write, pytest.raises(InterruptedError):
        lookup_refresh.run(spark, source, lake_dir)
    for _ in range(2):
        restated_df = lookup_refresh.run(spark, source, lake_dir)
        counts = collect_rows(
            restated_df, "borough", "old_trip_count", "new_trip_count"
        )
        assert_same_rows(counts, [("Old", 1, 0), ("New", 0, 1)])
    assert collect_rows(read_zones(spark, staged_source)) == [("2", "New", None, None)]
    assert read_parquet_rows(
        Path(lake_dir, borough_revenue.OUTPUT_NAME), "borough"
    ) == [("New",)]
