"""Find the most frequent destination zones for each pickup zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, rank

from fareloom.operators.zones import ZONE_AND_BOROUGH, totals_by_zone_pair
from fareloom.sources.tables import Source, read_trips, read_zones


def top_destinations(trips: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return routes between named zones with ``destination_rank`` up to ``top_n``, keeping ties."""
    routes = totals_by_zone_pair(
        trips, zones, ZONE_AND_BOROUGH, {"trip_count": count("*")}
    )
    rank_window = Window.partitionBy("pickup_zone", "pickup_borough").orderBy(
        desc("trip_count")
    )
    ranked = routes.withColumn("destination_rank", rank().over(rank_window))
    return ranked.filter(col("destination_rank") <= top_n)


def run(spark: SparkSession, source: Source) -> DataFrame:
    return top_destinations(read_trips(spark, source), read_zones(spark, source))
