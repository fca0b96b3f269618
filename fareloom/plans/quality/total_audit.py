"""Check that each vendor's trip totals equal the sum of their line items."""

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from fareloom.functions.money import to_cents, cents_to_money
from fareloom.functions.numeric import is_finite
from fareloom.functions.trips import CHARGE_ITEMS, trip_month
from fareloom.sources.tables import Source, read_trips

TOLERANCE = 0.005


def audit_totals(trips: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the count and size of mismatches above ``tolerance`` per vendor and pickup month.

    Null line items count as 0. Trips with a null total, or with any NaN or infinite amount, cannot
    be checked and are excluded.
    """
    items_finite = reduce(
        and_, (isnull(item) | is_finite(item) for item in CHARGE_ITEMS)
    )
    item_sum = reduce(add, (coalesce(item, lit(0.0)) for item in CHARGE_ITEMS))
    is_mismatch = col("gap") > tolerance
    gap_cents = when(is_mismatch, to_cents(col("gap"))).otherwise(0.0)
    return (
        trips.filter(is_finite("total_amount") & items_finite)
        .withColumn("gap", F.abs(col("total_amount") - item_sum))
        .groupBy("vendorid", trip_month().alias("trip_month"))
        .agg(
            count("*").alias("trip_count"),
            count_if(is_mismatch).alias("mismatch_count"),
            cents_to_money(F.sum(gap_cents)).alias("gap_sum"),
            cents_to_money(F.max(gap_cents)).alias("max_gap"),
        )
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return audit_totals(read_trips(spark, source))
