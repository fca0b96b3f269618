"""Command-line interface: ``python -m fareloom JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from fareloom.functions.clock import Period
from fareloom.jobs import (
    BATCH_JOBS,
    STREAM_JOBS,
    run_job,
    start_stream,
    job_accepts_parameter,
)
from fareloom.session import build_session
from fareloom.sources.tables import TABLES, resolve_table_location

# Job-specific options, as name -> (value parser, help text).
JOB_OPTIONS = {
    "period": (Period.parse, "reporting period, such as 2024-04-01:2024-06-30"),
    "cutoff": (date.fromisoformat, "updates received from this date on count as new"),
    "seed": (int, "seed of the sample, the clustering or the drawn passenger counts"),
    "table": (
        str,
        "name of the table in the output folder whose files are to be merged",
    ),
    "target_bytes": (int, "size of the files that a compaction aims for"),
    "every_seconds": (int, "keep a stream running and look for new files this often"),
    "files_per_batch": (int, "most files that a stream takes in one batch"),
    "file_pattern": (
        str,
        "names of the files that a stream takes, such as '*.parquet'",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the requested job."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job_name = args["job"]
    data_dir = args["data"]
    output_dir = args["output"]
    table_overrides = {table: args[table] for table in TABLES if args[table]}
    if not (data_dir or table_overrides):
        parser.error("name the input with --data or with the location of each table")
    options = {
        option: args[option] for option in JOB_OPTIONS if args[option] is not None
    }
    for option in options:
        if not job_accepts_parameter(job_name, option):
            parser.error(f"{job_name} does not take {_to_cli_flag(option)}")

    spark = build_session(f"fareloom {job_name}", dict(args["conf"]))
    source = {
        table: resolve_table_location(spark, data_dir, table)
        for table in TABLES
        if data_dir
    } | table_overrides
    if job_name in STREAM_JOBS:
        start_stream(spark, job_name, source, output_dir, **options).awaitTermination()
    else:
        run_job(spark, job_name, source, output_dir, **options)
    print(f"{job_name} is done; its result is in {output_dir}")


def _build_parser() -> argparse.ArgumentParser:
    jobs = BATCH_JOBS | {name: job.start for name, job in STREAM_JOBS.items()}
    parser = argparse.ArgumentParser(
        prog="fareloom",
        description="Run one taxi trip job.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n    {_get_job_summary(jobs[name])}" for name in jobs),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="folder for the results"
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder of <table>.parquet or .csv"
    )
    for table in TABLES:
        parser.add_argument(
            _to_cli_flag(table), metavar="LOCATION", help=f"where the table {table} is"
        )
    for option, (parse_value, help_text) in JOB_OPTIONS.items():
        parser.add_argument(_to_cli_flag(option), type=parse_value, help=help_text)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be given several times",
    )
    return parser


def _get_job_summary(job: Callable) -> str:
    """Return the first docstring line of the job, or of its module for ``run`` and ``start``."""
    doc_source = inspect.getmodule(job) if job.__name__ in ("run", "start") else job
    return (inspect.getdoc(doc_source) or "").partition("\n")[0].replace("``", "")


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
