"""Impute missing passenger counts from similar trips, so that app bookings stay in the reports.

Most trips have one passenger, so mode imputation would always give 1 and no imputed trip would
ever qualify for the long-trip report. Counts are instead sampled from the distribution among
similar trips, which preserves the share of larger groups.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, floor, lit

from fareloom.functions.clock import hour_of, is_weekend
from fareloom.functions.numeric import uniform_hash
from fareloom.functions.trips import (
    TRIP_KEY,
    LONG_TRIP_MILES,
    LONG_TRIP_PASSENGERS,
    PICKUP_LOCATION,
    PICKUP_TIME,
)
from fareloom.operators.joins import join_back
from fareloom.operators.pooling import smooth_with_group_prior
from fareloom.operators.zones import join_zones, deduplicate_zones
from fareloom.sources.tables import Source, read_trips, read_zones
from fareloom.workspace import materialize

PARTY_SIZES = range(1, 10)
CONTEXT_COLUMNS = ("weekend", "part_of_day", "is_far")
GROUP_KEYS = (PICKUP_LOCATION, *CONTEXT_COLUMNS)
PRIOR_KEYS = ("service_zone", *CONTEXT_COLUMNS)
PRIOR_STRENGTH = 50.0


def impute_passenger_counts(
    trips: DataFrame, zones: DataFrame, seed: int = 0
) -> DataFrame:
    """Fill null ``passenger_count`` values by sampling, leaving recorded counts unchanged.

    ``imputed`` flags the filled rows, and ``group_chance`` is the share of similar trips with more
    than two passengers. Sampling hashes the trip key, so reruns, duplicates and reversals get the
    same value. If no trip has a valid count, nothing is imputed.
    """
    pickup_time = col(PICKUP_TIME)
    recorded_count = col("passenger_count")
    featurized = trips.withColumns(
        {
            "weekend": is_weekend(pickup_time),
            "part_of_day": floor(hour_of(pickup_time) / 4),
            "is_far": col("trip_distance") > LONG_TRIP_MILES,
        }
    )
    random_draw = uniform_hash(lit(seed), *TRIP_KEY) * col("examples")
    sampled_count = 1 + sum(
        (col("draw") >= col(f"up_to_{n}")).cast("long") for n in PARTY_SIZES[:-1]
    )
    extra_columns = {
        "imputed": recorded_count.isNull() & sampled_count.isNotNull(),
        "group_chance": 1 - col(f"up_to_{LONG_TRIP_PASSENGERS}") / col("examples"),
    }
    return (
        join_back(featurized, _party_size_distribution(featurized, zones), GROUP_KEYS)
        .withColumn("draw", random_draw)
        .withColumns(
            {
                "passenger_count": coalesce(recorded_count, sampled_count),
                **extra_columns,
            }
        )
        .select(*trips.columns, *extra_columns)
    )


def run(spark: SparkSession, source: Source, seed: int = 0) -> DataFrame:
    return impute_passenger_counts(
        read_trips(spark, source), read_zones(spark, source), seed
    )


def _party_size_distribution(featurized: DataFrame, zones: DataFrame) -> DataFrame:
    """Return smoothed valid (``examples``) and cumulative (``up_to_<size>``) counts per group."""
    recorded_count = col("passenger_count")
    upper_bounds = {f"up_to_{size}": size for size in PARTY_SIZES[:-1]}
    group_counts = featurized.groupBy(*GROUP_KEYS).agg(
        count_if(recorded_count.between(1, PARTY_SIZES[-1])).alias("examples"),
        *(
            count_if(recorded_count.between(1, size)).alias(name)
            for name, size in upper_bounds.items()
        ),
    )
    zone_lookup = deduplicate_zones(zones)
    with_zones = join_zones(
        group_counts, zone_lookup, PICKUP_LOCATION, ["service_zone"], how="left"
    )
    smoothed = smooth_with_group_prior(
        materialize(with_zones),
        PRIOR_KEYS,
        "examples",
        list(upper_bounds),
        PRIOR_STRENGTH,
    )
    return smoothed.select(*group_counts.columns)
