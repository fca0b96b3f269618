"""Exact-size stratified random sampling without shuffling the full table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, lit, row_number

from fareloom.functions.numeric import uniform_hash
from fareloom.operators.joins import join_back

ROWS_PER_BUCKET = 256


def with_sampling_key(parquet_df: DataFrame, seed: int) -> DataFrame:
    """Add ``ticket``, a sampling key uniform in [0, 1), to rows read directly from Parquet files.

    The key hashes the row's values and its index within its file. It is therefore independent of
    file names and input splits, but still differs between duplicate rows.
    """
    sampling_key = uniform_hash(lit(seed), *parquet_df.columns, "_metadata.row_index")
    return parquet_df.withColumn("ticket", sampling_key)


def sample_by_stratum(
    df: DataFrame,
    strata: Sequence[str],
    sample_size_fn: Callable[[Column], Column],
    rows_per_cell: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return the ``sample_size_fn(stratum_rows)`` rows with the lowest ``ticket`` in each stratum.

    Adds ``stratum_rows`` and ``drawn_rows``. Sampling keys are counted in buckets of about
    ``rows_per_cell`` rows to find the cutoff bucket in which the sample size is reached. Only rows
    up to that bucket are shuffled, and no window partition is larger than one bucket.
    """
    sizes_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    sizes_df = sizes_df.withColumn("drawn_rows", sample_size_fn(col("stratum_rows")))
    # Keys far beyond the cutoff share one overflow bucket, which keeps the histogram small.
    bucket = least(
        floor(col("ticket") * col("stratum_rows") / rows_per_cell),
        ceil(2 * col("drawn_rows") / rows_per_cell),
    ).alias("_cell")
    cumulative_window = Window.partitionBy(*strata).orderBy("_cell")
    preceding_count = F.sum("count").over(cumulative_window) - col("count")
    cutoffs_df = (
        join_back(df, sizes_df, strata)
        .groupBy(*sizes_df.columns, bucket)
        .count()
        .withColumn("_still_needed", col("drawn_rows") - preceding_count)
        .filter(col("_still_needed").between(1, col("count")))
        .select(*sizes_df.columns, col("_cell").alias("_last_cell"), "_still_needed")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_cell").orderBy("ticket")
    )
    return (
        join_back(df, cutoffs_df, strata)
        .select("*", bucket)
        .filter(col("_cell") <= col("_last_cell"))
        .withColumn("_place", rank_in_bucket)
        .filter(
            (col("_cell") < col("_last_cell")) | (col("_place") <= col("_still_needed"))
        )
        .select(*df.columns, "stratum_rows", "drawn_rows")
    )
