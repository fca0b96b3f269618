"""Long-distance group trips, sorted by duration descending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fareloom.functions.trips import (
    LONG_TRIP_MILES,
    LONG_TRIP_PASSENGERS,
    is_long_trip,
    duration_whole_minutes,
)
from fareloom.operators.ranking import top_n_with_row_number, sort_with_salt
from fareloom.sinks.results import (
    read_first_rows,
    overwrite_parquet,
    resolve_result_location,
)
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import cached

OUTPUT_NAME = "q1_long_trips.parquet"
PREVIEW_ROWS = 20


def long_trips(
    trips: DataFrame,
    passenger_threshold: int = LONG_TRIP_PASSENGERS,
    miles_threshold: float = LONG_TRIP_MILES,
) -> DataFrame:
    """Return trips strictly above both thresholds with ``duration_minutes``, without cleaning."""
    filtered = trips.filter(is_long_trip(passenger_threshold, miles_threshold))
    return filtered.withColumn("duration_minutes", duration_whole_minutes())


def sort_by_duration_desc(trips: DataFrame) -> DataFrame:
    """Globally sort the output of ``long_trips`` by duration descending, with nulls last."""
    return sort_with_salt(trips, desc("duration_minutes"))


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the report, print a preview and return the saved result."""
    output_path = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    # A global sort reads its input twice, first to sample it. Cache the few percent of trips that
    # qualify to avoid a second full table scan.
    with cached(long_trips(read_trips(spark, source))) as filtered:
        saved = overwrite_parquet(sort_by_duration_desc(filtered), output_path)
    read_first_rows(saved, PREVIEW_ROWS).show(PREVIEW_ROWS)
    return saved


def preview(
    spark: SparkSession, source: Source, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``count`` long trips by duration, with row numbers, avoiding a full sort."""
    return top_n_with_row_number(
        long_trips(read_trips(spark, source)), desc("duration_minutes"), count
    )
