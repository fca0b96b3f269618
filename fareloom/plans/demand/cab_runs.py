"""Chain trips into the minimum number of runs that cabs could serve without driving empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from fareloom.functions.clock import SECONDS_PER_HOUR
from fareloom.functions.trips import (
    DROPOFF_LOCATION,
    DROPOFF_TIME,
    TRIP_KEY,
    PICKUP_LOCATION,
    PICKUP_TIME,
    has_plausible_duration,
    has_route,
)
from fareloom.operators.chains import compute_chain_positions
from fareloom.operators.matching import match_fifo
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize


def build_cab_runs(
    trips_df: DataFrame, max_wait_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return deduplicated valid trips with their ``run_id``, ``run_position`` and ``run_count``.

    A trip can follow another that ended at its pickup location at most ``max_wait_seconds``
    earlier. Each such link reduces the run count by one and involves a single location, so
    maximizing the links at each location minimizes the number of runs.
    """
    valid_trips_df = (
        trips_df.filter(has_route() & has_plausible_duration())
        .select(*TRIP_KEY)
        .distinct()
    )
    valid_trips_df = materialize(
        valid_trips_df.withColumn("id", monotonically_increasing_id()),
        compression="zstd",
    )
    dropoffs_df, pickups_df = (
        valid_trips_df.select(
            location_col, col(time_col).cast("timestamp_ntz"), "id"
        ).toDF("key", "time", "id")
        for location_col, time_col in (
            (DROPOFF_LOCATION, DROPOFF_TIME),
            (PICKUP_LOCATION, PICKUP_TIME),
        )
    )
    links_df = match_fifo(dropoffs_df, pickups_df, max_wait_seconds).toDF(
        "previous", "id"
    )
    links_df = materialize(links_df, compression="zstd")
    return valid_trips_df.join(compute_chain_positions(links_df), "id", "left").select(
        *TRIP_KEY,
        coalesce("head", "id").alias("run_id"),
        (zeroifnull("steps") + 1).alias("run_position"),
        lit(valid_trips_df.count() - links_df.count()).cast("long").alias("run_count"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return build_cab_runs(read_trips(spark, source))
