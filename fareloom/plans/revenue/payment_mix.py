"""Payment types per pickup borough and month, with the tip rate of card payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from fareloom.functions.numeric import is_finite, is_positive
from fareloom.functions.trips import (
    PAYMENT_TYPES,
    PICKUP_LOCATION,
    paid_by_card,
    trip_month,
)
from fareloom.operators.zones import BOROUGH, totals_by_zone
from fareloom.sources.tables import Source, read_trips, read_zones


def payment_mix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip counts by payment type and the tip-to-fare ratio for card payments.

    The ratio is limited to card payments because their tips are recorded.
    """
    payment_type = col("payment_type")
    counts = {
        f"{name}_trips": count_if(payment_type == code)
        for name, code in PAYMENT_TYPES.items()
    }
    counts["other_trips"] = count_if(
        payment_type.isNull() | ~payment_type.isin(*PAYMENT_TYPES.values())
    )
    is_valid_card_payment = (
        paid_by_card() & is_positive("fare_amount") & is_finite("tip_amount")
    )
    aggregations = {
        **counts,
        "card_tips": F.sum(when(is_valid_card_payment, col("tip_amount"))),
        "card_fares": F.sum(when(is_valid_card_payment, col("fare_amount"))),
    }
    monthly_totals = totals_by_zone(
        trips, zones, PICKUP_LOCATION, BOROUGH, aggregations, trip_month=trip_month()
    )
    tip_rate = try_divide("card_tips", "card_fares").alias("card_tip_rate")
    return monthly_totals.select("borough", "trip_month", *counts, tip_rate)


def run(spark: SparkSession, source: Source) -> DataFrame:
    return payment_mix(read_trips(spark, source), read_zones(spark, source))
