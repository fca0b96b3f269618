"""Revenue and trip count per drop-off borough, sorted by revenue descending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fareloom.functions.columns import alias_columns, sum_columns
from fareloom.functions.trips import DROPOFF_LOCATION, revenue_totals, total_revenue
from fareloom.operators.zones import BOROUGH, join_zones
from fareloom.sinks.results import (
    read_first_rows,
    overwrite_parquet,
    resolve_result_location,
)
from fareloom.sources.tables import Source, read_trips, read_zones

OUTPUT_NAME = "q3_revenue_by_borough.parquet"
PREVIEW_ROWS = 20


def location_totals(trips: DataFrame) -> DataFrame:
    """Pre-aggregate unrounded revenue and trip count by drop-off location ID for the report."""
    return trips.groupBy(DROPOFF_LOCATION).agg(*alias_columns(revenue_totals()))


def build_borough_report(totals_by_location: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate ``location_totals`` by borough, sort by unrounded revenue, then round once."""
    return (
        join_zones(totals_by_location, zones, DROPOFF_LOCATION, BOROUGH)
        .groupBy("borough")
        .agg(*sum_columns(revenue_totals()))
        .orderBy(desc("revenue_cents"))
        .select("borough", total_revenue(), "trip_count")
    )


def revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return (borough, total_revenue, trip_count) for each borough with at least one drop-off."""
    return build_borough_report(location_totals(trips), zones)


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the report, print a preview and return the saved result."""
    report = revenue_by_borough(read_trips(spark, source), read_zones(spark, source))
    saved = overwrite_parquet(
        report, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
    read_first_rows(saved, PREVIEW_ROWS).show(PREVIEW_ROWS)
    return saved
