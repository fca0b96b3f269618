"""Tests for running jobs by name through the CLI and the library API."""

import inspect
from pathlib import Path

import pytest

from fareloom.cli import main
from fareloom.jobs import BATCH_JOBS, STREAM_JOBS, run_job, job_accepts_parameter
from fareloom.streaming import live_long_trips
from tests.support import (
    SCHEMAS,
    get_file_mtimes,
    read_parquet_rows,
    trip,
    write_source,
    write_table,
    zone,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return write_source(tmp_path / "data", trips=[trip()], zones=[zone("1"), zone("2")])


def test_job_overwrites_only_its_own_output(source, output_dir):
    main(["MaxTipPerDay", "--data", source, "--output", output_dir])
    mtimes_before = get_file_mtimes(output_dir)
    main(["AvgFareByZone", "--data", source, "--output", output_dir])

    output_names = sorted(path.name for path in Path(output_dir).iterdir())
    assert output_names == ["q2_avg_fare_by_zone.parquet", "q4_max_tip_per_day.parquet"]
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()


def test_reports_run_on_staged_lake(source, tmp_path, output_dir):
    lake_dir = str(tmp_path / "lake")
    main(["stage_raw_datasets", "--data", source, "--output", lake_dir])
    main(["AmountsPerBorough", "--data", lake_dir, "--output", output_dir])
    report_path = Path(output_dir, "q3_revenue_by_borough.parquet")
    assert read_parquet_rows(report_path, "borough", "trip_count") == [("North", 1)]


def test_options_are_passed_to_job_and_output_uses_job_name(source, output_dir):
    job = "daily_borough_revenue_trend"
    main(
        [
            job,
            "--data",
            source,
            "--output",
            output_dir,
            "--period",
            "2024-06-01:2024-06-03",
        ]
    )
    counts = read_parquet_rows(Path(output_dir, f"{job}.parquet"), "trip_count")
    assert sorted(counts) == [(0,), (0,), (1,)]


def test_stream_stops_after_processing_available_files(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "landing"
    for name in ("first.parquet", "second.parquet"):
        write_table(
            landing_dir / name,
            "trips",
            [trip(passenger_count=3, trip_distance=6.0), trip()],
        )
    arguments = [
        "--trips",
        str(landing_dir),
        "--output",
        output_dir,
        "--files-per-batch",
        "1",
    ]
    main(["stream_long_trips", *arguments])
    assert live_long_trips.result(spark, output_dir).count() == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["NoSuchJob", "--data", "data"],
        ["LongTrips"],
        ["LongTrips", "--data", "data", "--seed", "1"],
        ["validate_trips", "--data", "data", "--period", "June"],
        ["LongTrips", "--data", "data", "--conf", "no_value"],
    ],
)
def test_invalid_arguments_fail_before_writing_output(arguments, output_dir):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--output", output_dir])
    assert exc_info.value.code == 2
    assert not Path(output_dir).exists()


def test_job_rejects_overwriting_its_own_source(output_dir):
    previous_output = Path(output_dir, "distinct_trips.parquet")
    write_table(previous_output / "part-0.parquet", "trips", [trip()])
    with pytest.raises(ValueError, match="own source"):
        main(["dedupe_trips", "--trips", str(previous_output), "--output", output_dir])
    assert len(read_parquet_rows(previous_output)) == 1


# One output file for each job that defines its own output names.
JOB_OUTPUT_FILES = {
    "LongTrips": "q1_long_trips.parquet",
    "AvgFareByZone": "q2_avg_fare_by_zone.parquet",
    "AmountsPerBorough": "q3_revenue_by_borough.parquet",
    "MaxTipPerDay": "q4_max_tip_per_day.parquet",
    "all_reports": "q1_long_trips.parquet",
    "full_refresh": "q2_avg_fare_by_zone.parquet",
    "trips_with_max_tip": "q4_trips_with_max_tip.parquet",
    "stage_raw_datasets": "zones.csv",
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_rejects_overwriting_directory_containing_an_input(
    spark, source, output_dir, name
):
    output_name = f"{name}.parquet"
    if job_accepts_parameter(name, "output_dir"):
        output_name = (
            JOB_OUTPUT_FILES.get(name)
            or inspect.getmodule(BATCH_JOBS[name]).OUTPUT_NAME
        )
    lookup_path = Path(output_dir, output_name, "lookup.parquet")
    write_table(lookup_path, "zones", [zone("1")])
    table_paths = {table: f"{source}/{table}.parquet" for table in SCHEMAS} | {
        "zones": str(lookup_path)
    }
    with pytest.raises(ValueError, match="own source"):
        run_job(spark, name, table_paths, output_dir)
    assert lookup_path.exists()


def test_job_rejects_writing_output_inside_an_input_table(spark, tmp_path):
    write_table(tmp_path / "trips" / "part-0.parquet", "trips", [trip()])
    with pytest.raises(ValueError, match="own source"):
        run_job(
            spark, "trip_dates", {"trips": f"{tmp_path}/trips"}, f"{tmp_path}/trips"
        )


def test_caller_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_run_job_rejects_unknown_job_name(spark, source, output_dir):
    with pytest.raises(ValueError, match="Unknown job 'NoSuchJob'"):
        run_job(spark, "NoSuchJob", source, output_dir)


def test_readme_lists_every_job():
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    assert [
        name for name in (*BATCH_JOBS, *STREAM_JOBS) if f"`{name}`" not in readme
    ] == []
