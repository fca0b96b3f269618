"""Build the billable trips table by removing duplicates, reversals and cancelled charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from fareloom.functions.numeric import finite_or_null
from fareloom.functions.trips import TRIP_KEY
from fareloom.operators.copies import count_duplicates
from fareloom.operators.joins import join_back
from fareloom.operators.running import sample_range_bounds, with_preceding_aggregates
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize

OUTPUT_NAME = "billable_trips.parquet"


def billable_trips(
    trips: DataFrame,
    cancel_first: Column | None = None,
    has_copies: bool = True,
    reversals_among: Column | None = None,
) -> DataFrame:
    """Return the distinct records that are neither reversals nor cancelled by one.

    A reversal has a negative total. It cancels at most one charge with the same trip key and the
    opposite total, regardless of other fields (its payment type usually differs). If several
    charges match, those satisfying ``cancel_first`` are cancelled first, with ties broken by
    ascending column values. Records with a zero, null or non-finite total are neither charges nor
    reversals and are kept.

    If ``has_copies`` is false, the input must already be distinct and the deduplication shuffle is
    skipped. ``reversals_among`` is a predicate that every reversal must satisfy; it enables file
    skipping when scanning for reversals.
    """

    def deduplicate_if_needed(df: DataFrame) -> DataFrame:
        return df.distinct() if has_copies else df

    total = finite_or_null("total_amount")
    join_keys = [*TRIP_KEY, "_amount"]
    is_reversal = (total < 0).eqNullSafe(True)
    with_amount = trips.withColumn("_amount", F.abs(total))
    reversal_candidates = (
        with_amount if reversals_among is None else with_amount.filter(reversals_among)
    )
    reversals = deduplicate_if_needed(reversal_candidates.filter(is_reversal)).groupBy(
        *join_keys
    )
    charges = join_back(
        with_amount.filter(~is_reversal),
        reversals.agg(count("*").alias("_reversals")),
        join_keys,
        "left",
    )

    cancel_last = lit(False) if cancel_first is None else ~cancel_first
    rank_columns = {
        "_turn": struct(cancel_last.alias("spared"), *trips.columns),
        "charges": lit(1),
    }
    matched = materialize(
        deduplicate_if_needed(charges.filter(isnotnull("_reversals")))
    ).withColumns(rank_columns)
    bounds = sample_range_bounds(matched.select("_turn"), "_turn")
    ranked = with_preceding_aggregates(
        matched, join_keys, "_turn", bounds, charges=F.sum
    )
    uncancelled = ranked.filter(col("preceding_charges") >= col("_reversals"))
    unmatched = charges.filter(isnull("_reversals")).select(*trips.columns)
    if has_copies:
        unmatched = count_duplicates(unmatched, forerunner=trips).drop("copies")
    return unmatched.unionByName(uncancelled.select(*trips.columns))


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the billable trips table and return it."""
    billable = billable_trips(read_trips(spark, source))
    return overwrite_parquet(
        billable, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
