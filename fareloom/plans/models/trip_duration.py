"""Predict trip duration from features known at pickup: route, distance and time of week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, floor, greatest, lit, ln, struct, when

from fareloom.functions.clock import Period, hour_of, is_weekend
from fareloom.functions.numeric import clamp
from fareloom.functions.trips import (
    TRIP_KEY,
    MAX_TRIP_SECONDS,
    PICKUP_TIME,
    REPORTING_PERIOD,
    MIN_TRIP_SECONDS,
    duration_exact_minutes,
    has_plausible_distance,
    has_plausible_duration,
)
from fareloom.operators.additive_model import AdditiveModel
from fareloom.operators.zones import join_route_zones, deduplicate_zones
from fareloom.sources.tables import Source, read_trips, read_zones

# Traffic effects are multiplicative, so they are additive on a log scale. Exponentiating gives a
# typical duration (geometric mean) rather than an arithmetic mean, which keeps absolute error low.
MODEL = AdditiveModel(
    label="log_minutes",
    categories=("distance_band", "daily_hour", "boroughs", "service_zones"),
    numbers=("log_miles",),
    penalty=5.0,
)
MIN_MILES = 0.1
DEFAULT_LOG_MINUTES = 2.5


def predict_durations(
    trips: DataFrame, zones: DataFrame, train_period: Period, score_period: Period
) -> DataFrame:
    """Train on plausible trips picked up in ``train_period``; predict those in ``score_period``."""
    plausible = trips.filter(has_plausible_duration() & has_plausible_distance())
    featurized = _with_features(plausible, zones)
    pickup_time = col(PICKUP_TIME)
    fitted_model = MODEL.fit(
        featurized.filter(train_period.contains(pickup_time)), DEFAULT_LOG_MINUTES
    )
    minutes = clamp(exp("prediction"), MIN_TRIP_SECONDS / 60, MAX_TRIP_SECONDS / 60)
    return fitted_model.predict(
        featurized.filter(score_period.contains(pickup_time))
    ).select(
        *TRIP_KEY, "trip_distance", "actual_minutes", minutes.alias("predicted_minutes")
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict the last month of ``period`` with a model trained on the preceding months."""
    trips = read_trips(spark, source, period)
    zones = read_zones(spark, source)
    return predict_durations(trips, zones, *period.split_off_last_month())


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    zone_lookup = deduplicate_zones(zones)
    with_zones = join_route_zones(
        trips, zone_lookup, ["borough", "service_zone"], "left"
    )
    pickup_time = col(PICKUP_TIME)
    log_miles = ln(greatest("trip_distance", lit(MIN_MILES)))
    return with_zones.withColumns(
        {
            "actual_minutes": duration_exact_minutes(),
            "log_minutes": ln(duration_exact_minutes()),
            "log_miles": log_miles,
            "distance_band": floor(4 * log_miles),
            "daily_hour": hour_of(pickup_time)
            + when(is_weekend(pickup_time), 24).otherwise(0),
            "boroughs": struct("pickup_borough", "dropoff_borough"),
            "service_zones": struct("pickup_service_zone", "dropoff_service_zone"),
        }
    )
