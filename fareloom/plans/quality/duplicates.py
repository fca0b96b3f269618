"""Deduplicate trip records that were uploaded more than once."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.copies import count_duplicates
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.tables import Source, read_trips

OUTPUT_NAME = "distinct_trips.parquet"


def deduplicate_trips(
    trips: DataFrame, forerunner: DataFrame | None = None
) -> DataFrame:
    """Return each distinct record with its number of occurrences in ``copies``.

    Records are compared on all columns, not by hash, so collisions cannot merge different trips.
    ``forerunner`` is an optional cheaper-to-read superset of ``trips`` that avoids recomputation.
    """
    return count_duplicates(trips, forerunner)


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the deduplicated trips table and return it."""
    deduplicated = deduplicate_trips(read_trips(spark, source))
    return overwrite_parquet(
        deduplicated, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
