"""Average fare per pickup zone, sorted descending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fareloom.functions.trips import PICKUP_LOCATION, average_fare, fare_totals
from fareloom.operators.ranking import top_n_with_row_number
from fareloom.operators.zones import ZONE_AND_BOROUGH, totals_by_zone
from fareloom.sinks.results import (
    read_first_rows,
    overwrite_parquet,
    resolve_result_location,
)
from fareloom.sources.tables import Source, read_trips, read_zones

OUTPUT_NAME = "q2_avg_fare_by_zone.parquet"
PREVIEW_ROWS = 50


def average_fare_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the unrounded average fare per (zone, borough), sorted descending.

    Location IDs with the same zone and borough names are grouped together.
    """
    totals = totals_by_zone(
        trips, zones, PICKUP_LOCATION, ZONE_AND_BOROUGH, fare_totals()
    )
    return totals.select(*ZONE_AND_BOROUGH, average_fare()).orderBy(
        desc("average_fare")
    )


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the report, print a preview with untruncated names and return the saved result."""
    report = average_fare_by_zone(read_trips(spark, source), read_zones(spark, source))
    saved = overwrite_parquet(
        report, resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    )
    read_first_rows(saved, PREVIEW_ROWS).show(PREVIEW_ROWS, truncate=False)
    return saved


def preview(
    spark: SparkSession, source: Source, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``count`` pickup zones by average fare, with row numbers."""
    report = average_fare_by_zone(read_trips(spark, source), read_zones(spark, source))
    return top_n_with_row_number(report, desc("average_fare"), count)
