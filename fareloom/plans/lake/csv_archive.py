"""Load archived trip CSV into typed Parquet and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fareloom.sinks.results import overwrite_split_tables, resolve_result_location
from fareloom.sources.tables import Source, is_csv, resolve_table_location, read_table
from fareloom.sources.trip_csv import OK, parse_trip_lines, read_csv_lines

OUTPUT_NAME = "archive"
LOADED, QUARANTINED = "loaded", "quarantined"


def read_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``trip_lines`` from either CSV files (``folder/*.csv``) or a table of raw lines."""
    location = resolve_table_location(spark, source, "trip_lines")
    if is_csv(location):
        return read_csv_lines(spark, location)
    return read_table(spark, source, "trip_lines")


def load_archive(lines: DataFrame, location: str) -> list[DataFrame]:
    """Overwrite and return the typed table and the quarantine table, parsing each line once.

    They are written to ``outcome=loaded`` and ``outcome=quarantined``. Only quarantined rows keep
    the raw text.
    """
    is_valid = col("status") == OK
    classified = parse_trip_lines(lines).withColumns(
        {
            "line_text": when(~is_valid, col("line_text")),
            "outcome": when(is_valid, LOADED).otherwise(QUARANTINED),
        }
    )
    return overwrite_split_tables(
        classified, location, "outcome", [LOADED, QUARANTINED]
    )


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the archive and return the stored parse status and trip columns of each line."""
    location = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    loaded, quarantined = load_archive(read_archive(spark, source), location)
    return loaded.unionByName(quarantined).drop("line_text")
