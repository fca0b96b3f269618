"""Split trips into a valid table and a quarantine table that lists each row's rule violations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif, when

from fareloom.functions.clock import Period
from fareloom.functions.numeric import finite_or_null
from fareloom.functions.trips import (
    DROPOFF_TIME,
    PICKUP_TIME,
    REPORTING_PERIOD,
    has_plausible_distance,
    has_plausible_duration,
)
from fareloom.operators.zones import join_route_zones, deduplicate_zones
from fareloom.sinks.results import overwrite_split_tables, resolve_result_location
from fareloom.sources.tables import Source, read_trips, read_zones

OUTPUT_NAME = "checked_trips"
VALID, QUARANTINED = "valid", "quarantined"

# This order determines the order of a quarantined trip's reasons.
RULES = (
    "missing_time",
    "out_of_period",
    "bad_duration",
    "bad_distance",
    "bad_amount",
    "unknown_location",
)


def with_rule_violations(
    trips: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Add a boolean column for each rule in ``RULES`` that is true when the trip violates it."""
    trips_with_zones = join_route_zones(
        trips, deduplicate_zones(zones), ["locationid"], "left"
    )
    has_valid_amounts = (finite_or_null("fare_amount") >= 0) & (
        finite_or_null("total_amount") >= 0
    )
    violations = {
        "missing_time": isnull(PICKUP_TIME) | isnull(DROPOFF_TIME),
        "out_of_period": ~period.contains(col(PICKUP_TIME)),
        "bad_duration": ~has_plausible_duration(),
        "bad_distance": _is_false_or_null(has_plausible_distance()),
        "bad_amount": _is_false_or_null(has_valid_amounts),
        "unknown_location": isnull("pickup_locationid") | isnull("dropoff_locationid"),
    }
    return trips_with_zones.withColumns(violations).select(*trips.columns, *RULES)


def with_outcome(trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Add ``reasons`` (comma-separated violated rules, or null if none) and ``outcome``."""
    reasons = concat_ws(",", *(when(col(rule), rule) for rule in RULES))
    return (
        with_rule_violations(trips, zones, period)
        .withColumn("reasons", nullif(reasons, lit("")))
        .withColumn("outcome", when(isnull("reasons"), VALID).otherwise(QUARANTINED))
        .drop(*RULES)
    )


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Overwrite ``outcome=valid`` and ``outcome=quarantined`` in one scan; return the latter."""
    validated = with_outcome(
        read_trips(spark, source), read_zones(spark, source), period
    )
    output_path = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    _, quarantined = overwrite_split_tables(
        validated, output_path, "outcome", [VALID, QUARANTINED]
    )
    return quarantined


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
