"""Copy the raw trips and zone lookup into the lake without cleaning, and build a manifest."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from fareloom import storage
from fareloom.sinks.results import (
    replace_csv,
    overwrite_parquet,
    resolve_result_location,
)
from fareloom.sources.listing import list_files
from fareloom.sources.tables import Source, read_trips, read_zones
from fareloom.workspace import resolve_output_folder

FORMATS = {"trips": "parquet", "zones": "csv"}
LISTING_NAME = "stored_files.parquet"


def get_staged_source(lake_dir: str) -> dict[str, str]:
    """Return the staged dataset paths as a mapping that any job accepts as its ``source``."""
    return {
        name: storage.join_path(lake_dir, f"{name}.{fmt}")
        for name, fmt in FORMATS.items()
    }


def stage(spark: SparkSession, source: Source, lake_dir: str) -> None:
    """Overwrite both staged datasets. Nothing is written unless both sources can be opened."""
    trips = read_trips(spark, source)
    zones = read_zones(spark, source)
    staged_paths = {
        name: resolve_result_location(spark, source, lake_dir, f"{name}.{fmt}")
        for name, fmt in FORMATS.items()
    }
    overwrite_parquet(trips, staged_paths["trips"])
    replace_csv(zones, staged_paths["zones"])


def build_manifest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read back each staged dataset and return its row count, file count and size in bytes."""
    staged_paths = get_staged_source(lake_dir)
    datasets = {
        "trips": read_trips(spark, staged_paths),
        "zones": read_zones(spark, staged_paths),
    }
    entries = [
        list_files(spark, staged_paths[name])
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
        .select(
            lit(name).alias("dataset"),
            lit(FORMATS[name]).alias("file_format"),
            df.agg(count("*")).scalar().alias("row_count"),
            "file_count",
            coalesce("size_bytes", lit(0)).alias("size_bytes"),
        )
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, entries)


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw data in the lake directory ``output_dir`` and return the manifest.

    Also writes the name and size of every staged file to the lake table ``LISTING_NAME``.
    """
    lake_dir = resolve_output_folder(spark, output_dir)
    listing_path = resolve_result_location(spark, source, lake_dir, LISTING_NAME)
    stage(spark, source, lake_dir)
    overwrite_parquet(
        list_files(spark, *get_staged_source(lake_dir).values()).hint("rebalance"),
        listing_path,
    )
    print(f"The stored files are listed in {listing_path}")
    return build_manifest(spark, lake_dir)
