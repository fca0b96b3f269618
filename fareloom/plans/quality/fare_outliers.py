"""Find trips whose fare is far above or below the median for their route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from fareloom.functions.money import CENT
from fareloom.functions.numeric import is_positive
from fareloom.functions.trips import ROUTE, has_route
from fareloom.operators.joins import join_back
from fareloom.operators.percentiles import continuous_percentiles
from fareloom.sources.tables import Source, read_trips


def find_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare is over ``factor`` times above or below their route's exact median.

    Only positive fares are considered, and only on routes with at least ``min_trips`` of them.
    """
    charged_trips = trips.filter(has_route() & is_positive("fare_amount"))
    medians = (
        continuous_percentiles(charged_trips, ROUTE, "fare_amount", [50], step=CENT)
        .filter(col("row_count") >= min_trips)
        .withColumnsRenamed(
            {"row_count": "route_trip_count", "p50": "route_median_fare"}
        )
    )
    fare = col("fare_amount")
    median = col("route_median_fare")
    outlier_type = when(fare > median * factor, "high").when(
        fare < median / factor, "low"
    )
    labeled = join_back(charged_trips, medians, ROUTE).withColumn(
        "verdict", outlier_type
    )
    return labeled.filter(isnotnull("verdict"))


def run(spark: SparkSession, source: Source) -> DataFrame:
    return find_fare_outliers(read_trips(spark, source))
