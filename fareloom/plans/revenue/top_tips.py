"""Top trips by tip amount per pickup borough and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fareloom.functions.numeric import is_positive
from fareloom.functions.trips import PICKUP_LOCATION, PICKUP_TIME, trip_date
from fareloom.operators.ranking import top_k_per_group
from fareloom.operators.zones import BOROUGH, join_zones
from fareloom.sources.tables import Source, read_trips, read_zones


def top_tips(trips: DataFrame, zones: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return tipped trips with ``tip_rank`` up to ``max_rank``. Ties share a rank and are kept."""
    tipped_trips = trips.filter(isnotnull(PICKUP_TIME) & is_positive("tip_amount"))
    trips_with_date = tipped_trips.withColumn("trip_date", trip_date())
    trips_with_borough = join_zones(trips_with_date, zones, PICKUP_LOCATION, BOROUGH)
    ranked = top_k_per_group(
        trips_with_borough, ["borough", "trip_date"], "tip_amount", max_rank, "tip_rank"
    )
    return ranked.select("borough", "trip_date", "tip_rank", *trips.columns)


def run(spark: SparkSession, source: Source) -> DataFrame:
    return top_tips(read_trips(spark, source), read_zones(spark, source))
