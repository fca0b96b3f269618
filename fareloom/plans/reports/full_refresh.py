"""End-to-end pipeline from raw files to the four reports, safe to interrupt and resume.

Each completed step writes a marker with a fingerprint of its input and output files. A rerun
skips the step only if that fingerprint still matches, so completed work is not repeated and
stale, corrupt or partially written output is always rebuilt.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fareloom import __version__, storage
from fareloom.plans.lake.raw_staging import stage, get_staged_source
from fareloom.plans.reports.standing import REPORTS
from fareloom.sinks.results import resolve_result_location
from fareloom.sources.listing import fingerprint_files
from fareloom.sources.tables import Source, resolve_table_location
from fareloom.workspace import resolve_output_folder

LAKE_NAME = "lake"
MARKER_FOLDER = "_refresh"
STAGING_STEP_NAME = "Staging"


def run_refresh_steps(
    spark: SparkSession, source: Source, output_dir: str
) -> Iterator[str]:
    """Run each out-of-date step and yield its name on completion."""
    lake_dir = storage.join_path(output_dir, LAKE_NAME)
    staged_source = get_staged_source(lake_dir)
    raw_paths = [
        resolve_table_location(spark, source, table) for table in staged_source
    ]
    staged_paths = list(staged_source.values())
    steps = [
        (
            STAGING_STEP_NAME,
            partial(stage, spark, source, lake_dir),
            raw_paths + staged_paths,
        )
    ]
    for name, report in REPORTS.items():
        paths = [
            *staged_paths,
            resolve_result_location(spark, source, output_dir, report.output_name),
        ]
        steps.append(
            (name, partial(report.run, spark, staged_source, output_dir), paths)
        )
    for name, action, paths in steps:
        if _rerun_if_changed(
            spark, action, paths, storage.join_path(output_dir, MARKER_FOLDER, name)
        ):
            yield name


def summarize_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return control totals (report, row_count, measure_sum) for the saved reports."""
    control_totals = [
        spark.read.parquet(storage.join_path(output_dir, report.output_name)).select(
            lit(report.output_name.removesuffix(".parquet")).alias("report"),
            count("*").alias("row_count"),
            F.sum(report.measure).cast("double").alias("measure_sum"),
        )
        for report in REPORTS.values()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Refresh the lake and all reports in ``output_dir`` and return the reports' control totals."""
    resolved_dir = resolve_output_folder(spark, output_dir)
    for name in run_refresh_steps(spark, source, resolved_dir):
        print(f"Refreshed {name}")
    return summarize_reports(spark, resolved_dir)


def _rerun_if_changed(
    spark: SparkSession,
    action: Callable[[], object],
    paths: Sequence[str],
    marker_path: str,
) -> bool:
    def compute_fingerprint() -> str:
        return f"{__version__}:{fingerprint_files(spark, *paths)}"

    saved_fingerprint = storage.read_marker(spark, marker_path)
    if (
        saved_fingerprint
        and all(storage.exists(spark, path) for path in paths)
        and saved_fingerprint == compute_fingerprint()
    ):
        return False
    action()
    storage.write_marker(spark, marker_path, compute_fingerprint())
    return True
