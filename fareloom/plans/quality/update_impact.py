"""Dry-run the upsert to show how each vendor's updates would affect trips and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when, zeroifnull

from fareloom.functions.columns import sum_columns
from fareloom.functions.money import to_cents, cents_to_money
from fareloom.functions.numeric import finite_or_null
from fareloom.functions.trips import TRIP_KEY
from fareloom.operators.joins import fits_broadcast, null_safe_join
from fareloom.operators.upsert import PRECEDENCE_COLUMNS, get_latest_updates
from fareloom.sources.tables import Source, read_trips, read_updates
from fareloom.workspace import materialize


def update_impact(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return affected trips, replaced rows and before/after revenue per vendor and ``effect``.

    Each trip's latest update is classified as 'added', 'corrected', 'withdrawn', or 'ignored' if it
    withdraws a trip that is not in the table. Null and non-finite totals count as 0.
    """
    total_cents = zeroifnull(to_cents(finite_or_null("total_amount")))
    is_withdrawn = col("withdrawn")
    cents_after = when(is_withdrawn, 0.0).otherwise(total_cents).alias("cents_after")
    update_amounts = updates.select(
        *TRIP_KEY, *PRECEDENCE_COLUMNS, is_withdrawn, cents_after
    )
    latest_updates = materialize(
        get_latest_updates(update_amounts).drop(*PRECEDENCE_COLUMNS)
    )

    # If the updated keys fit in a broadcast, prefilter to avoid shuffling unaffected trips.
    updated_keys = latest_updates.select(*TRIP_KEY)
    if fits_broadcast(updated_keys):
        trips = null_safe_join(trips, broadcast(updated_keys), TRIP_KEY, "left_semi")
    per_trip = (
        trips.select(*TRIP_KEY, total_cents.alias("cents_before"))
        .unionByName(latest_updates, allowMissingColumns=True)
        .groupBy(*TRIP_KEY)
        .agg(
            count("cents_before").alias("stored_rows"),
            *sum_columns(["cents_before", "cents_after"]),
            F.max(is_withdrawn).alias("withdrawn"),
        )
    )

    is_stored = col("stored_rows") > 0
    effect = (
        when(is_stored & is_withdrawn, "withdrawn")
        .when(is_stored, "corrected")
        .when(is_withdrawn, "ignored")
        .otherwise("added")
    )
    return (
        per_trip.filter(is_withdrawn.isNotNull())
        .groupBy("vendorid", effect.alias("effect"))
        .agg(
            count("*").alias("trip_count"),
            F.sum("stored_rows").alias("replaced_rows"),
            cents_to_money(F.sum(zeroifnull("cents_before"))).alias("revenue_before"),
            cents_to_money(F.sum("cents_after")).alias("revenue_after"),
        )
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return update_impact(read_trips(spark, source), read_updates(spark, source))
