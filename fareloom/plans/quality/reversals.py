"""Reconcile fare reversals with their original charges and report unmatched reversals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, greatest, lit, xxhash64

from fareloom.functions.numeric import is_finite
from fareloom.functions.trips import TRIP_KEY
from fareloom.operators.joins import fits_broadcast
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count charges, reversals and unmatched reversals per trip key and reversed ``amount``.

    Equal charges are interchangeable, so comparing counts avoids pairing individual rows.
    """
    total = col("total_amount")
    keys = [*TRIP_KEY, "amount"]
    transactions = trips.filter(is_finite("total_amount") & (total != 0))
    transactions = transactions.select(*TRIP_KEY, F.abs(total).alias("amount"), total)

    # Reversals are rare. If their key hashes fit in a broadcast, prefilter to reduce the shuffle.
    key_hash = xxhash64(*keys)
    reversal_hashes = materialize(
        transactions.filter(total < 0).select(key_hash.alias("reversed_hash"))
    )
    if fits_broadcast(reversal_hashes):
        join_condition = key_hash == col("reversed_hash")
        transactions = transactions.join(
            broadcast(reversal_hashes), join_condition, "left_semi"
        )

    excess_reversals = col("reversal_count") - col("charge_count")
    return (
        transactions.groupBy(*keys)
        .agg(
            count_if(total > 0).alias("charge_count"),
            count_if(total < 0).alias("reversal_count"),
        )
        .filter(col("reversal_count") > 0)
        .withColumn("unmatched_reversals", greatest(excess_reversals, lit(0)))
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return match_reversals(read_trips(spark, source))
