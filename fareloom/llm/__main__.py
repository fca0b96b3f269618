"""Command-line interface: ``python -m fareloom.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from fareloom.llm import queries
from fareloom.session import build_session
from fareloom.workspace import intermediate_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.archive_derivatives,
        queries.document_languages,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.token_digests,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and write its result as Parquet. The output directory must not exist."""
    parser = argparse.ArgumentParser(
        prog="fareloom.llm",
        description="Run one corpus job.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="folder of the input"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="new folder to write"
    )
    args = parser.parse_args(argv)

    spark = build_session(f"fareloom {args.job}")
    with intermediate_scope(spark):
        JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
