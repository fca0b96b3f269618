"""A denormalized trip table for ad hoc analysis, with zone names, pickup date and duration."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.trips import trip_date, duration_whole_minutes
from fareloom.operators.zones import join_route_zones
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.tables import Source, read_trips, read_zones

OUTPUT_NAME = "trips_with_zones.parquet"


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join trips to zones. Unmatched IDs get null names; duplicate IDs duplicate the trip."""
    joined = join_route_zones(trips, zones, how="left")
    return joined.withColumns(
        {"trip_date": trip_date(), "duration_minutes": duration_whole_minutes()}
    )


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the denormalized trip table."""
    enriched_trips = trips_with_zones(
        read_trips(spark, source), read_zones(spark, source)
    )
    return overwrite_parquet(
        enriched_trips, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
