"""A reproducible, weighted trip sample for notebook analysis that covers every pickup location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, greatest, least, lit

from fareloom.functions.trips import PICKUP_LOCATION
from fareloom.operators.sampling import sample_by_stratum, with_sampling_key
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.tables import Source, read_trips

OUTPUT_NAME = "trip_sample.parquet"


def stratified_sample(
    trips: DataFrame, seed: int, downsample_factor: int = 100, min_rows: int = 5
) -> DataFrame:
    """Sample one in ``downsample_factor`` stored trips from each pickup location.

    Each location contributes at least ``min_rows`` trips, or all of them if it has fewer.
    ``sample_weight`` is the number of trips a sampled row represents, so weighted counts and sums
    estimate those of the full table.
    """

    def get_sample_size(stratum_size: Column) -> Column:
        return least(
            stratum_size,
            greatest(ceil(stratum_size / downsample_factor), lit(min_rows)),
        )

    sampled = sample_by_stratum(
        with_sampling_key(trips, seed), [PICKUP_LOCATION], get_sample_size
    )
    weight = col("stratum_rows") / col("drawn_rows")
    return sampled.select(*trips.columns, "stratum_rows", weight.alias("sample_weight"))


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Overwrite and return the stored sample, which is deterministic for the same files and seed."""
    sample = stratified_sample(read_trips(spark, source), seed)
    return overwrite_parquet(
        sample, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
