"""Predict the probability of a generous tip on trips paid by card."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, ln

from fareloom.functions.clock import Period
from fareloom.functions.numeric import clamp, finite_or_null, is_positive
from fareloom.functions.trips import (
    CHARGE_ITEMS,
    MAX_FARE,
    TRIP_KEY,
    PICKUP_LOCATION,
    PICKUP_TIME,
    REPORTING_PERIOD,
    paid_by_card,
    pickup_hour,
)
from fareloom.operators.additive_model import AdditiveModel
from fareloom.operators.zones import join_zones, deduplicate_zones
from fareloom.sources.tables import Source, read_trips, read_zones

GENEROUS_TIP_RATIO = 0.25
MODEL = AdditiveModel(
    label="outcome",
    categories=(
        "vendorid",
        PICKUP_LOCATION,
        "borough",
        "service_zone",
        "hour",
        "bill_share_band",
    ),
    numbers=("log_fare",),
    penalty=4.0,
    logistic=True,
)


def score_tips(
    trips: DataFrame, zones: DataFrame, train_period: Period, score_period: Period
) -> DataFrame:
    """Train on card trips picked up in ``train_period`` and score those in ``score_period``.

    A generous tip is at least ``GENEROUS_TIP_RATIO`` of the fare. Tip and total are not features.
    """
    is_eligible = (
        paid_by_card()
        & is_positive("fare_amount")
        & (finite_or_null("tip_amount") >= 0)
    )
    featurized = _with_features(trips.filter(is_eligible), zones)
    pickup_time = col(PICKUP_TIME)
    fitted_model = MODEL.fit(
        featurized.filter(train_period.contains(pickup_time)), default=0.5
    )
    scored = fitted_model.predict(featurized.filter(score_period.contains(pickup_time)))
    probability = col("prediction").alias("generous_chance")
    return scored.select(
        *TRIP_KEY, "fare_amount", "tip_amount", "generous", probability
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Score the last month of ``period`` with a model trained on the preceding months."""
    trips = read_trips(spark, source, period)
    zones = read_zones(spark, source)
    return score_tips(trips, zones, *period.split_off_last_month())


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    fare = col("fare_amount")
    is_generous = col("tip_amount") >= fare * GENEROUS_TIP_RATIO
    # Card terminals suggest tips in 5% increments of the whole bill, so the useful signal is the
    # lowest increment that would count as generous.
    charges = (
        coalesce(finite_or_null(item), lit(0.0))
        for item in CHARGE_ITEMS
        if item != "tip_amount"
    )
    required_share = GENEROUS_TIP_RATIO * fare / greatest(reduce(add, charges), fare)
    zone_columns = ["borough", "service_zone"]
    with_zones = join_zones(
        trips, deduplicate_zones(zones), PICKUP_LOCATION, zone_columns, how="left"
    )
    return with_zones.withColumns(
        {
            "generous": is_generous,
            "outcome": is_generous.cast("double"),
            "hour": pickup_hour(),
            "bill_share_band": ceil(required_share * 40),
            "log_fare": ln(clamp(fare, 1, MAX_FARE)),
        }
    )
