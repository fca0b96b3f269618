"""Estimate distinct routes per day, week and month from stored daily HyperLogLog sketches."""

from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    xxhash64,
)

from fareloom.functions.clock import Grain, start_of
from fareloom.functions.columns import stack
from fareloom.functions.trips import PICKUP_TIME, ROUTE, has_route, trip_date
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.tables import Source, read_trips

OUTPUT_NAME = "daily_route_sketches.parquet"

# 2**14 HyperLogLog registers: about 8 KB per day, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Return one row per pickup date with its exact trip count and a sketch of its routes."""
    return (
        trips.filter(has_route() & isnotnull(PICKUP_TIME))
        .groupBy(trip_date().alias("trip_date"))
        .agg(
            count("*").alias("trip_count"),
            hll_sketch_agg(xxhash64(*ROUTE), SKETCH_BITS).alias("routes"),
        )
    )


def estimate_routes(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into daily, weekly and monthly estimates without rescanning the trips."""
    period_starts = {
        grain: start_of(grain, col("trip_date")) for grain in get_args(Grain)
    }
    periods = stack(
        *(
            {"grain": lit(grain), "period_start": start}
            for grain, start in period_starts.items()
        )
    )
    return (
        sketches.select(periods, "trip_count", "routes")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("route_estimate"),
        )
    )


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored sketches and return the estimates computed from them."""
    output_path = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    return estimate_routes(
        overwrite_parquet(build_daily_sketches(read_trips(spark, source)), output_path)
    )
