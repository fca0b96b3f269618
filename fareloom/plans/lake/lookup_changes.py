"""Diff two versions of the zone lookup and count the trips affected by each change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from fareloom.operators.stops import location_traffic
from fareloom.operators.zones import ZONE_AND_BOROUGH, location_key
from fareloom.plans.lake.zone_edition import union_zone_versions, read_zone_version
from fareloom.sources.tables import Source, read_trips, read_zones


def diff_locations(old_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return (location_id, change) rows: 'added', 'retired', 'moved' (borough), or else 'renamed'.

    An ID can appear more than once, so its sets of boroughs and zone names are compared.
    """
    in_old, in_new = col("in_old"), col("in_new")
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "retired")
        .when(bool_or((in_old != in_new) & (col("field") == "borough")), "moved")
        .when(bool_or(in_old != in_new), "renamed")
    )
    return (
        union_zone_versions(old_zones, new_zones)
        .withColumn("location_id", location_key())
        .unpivot(["location_id", "is_new"], list(ZONE_AND_BOROUGH), "field", "name")
        .groupBy("location_id", "field", "name")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy("location_id")
        .agg(change_type.alias("change"))
        .dropna()
    )


def lookup_changes(
    trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Add ``pickups`` and ``dropoffs`` to ``diff_locations`` for review before a lookup refresh."""
    changes = diff_locations(old_zones, new_zones)
    return changes.join(location_traffic(trips), "location_id", "left").fillna(0)


def run(spark: SparkSession, source: Source) -> DataFrame:
    old_zones = read_zones(spark, source)
    new_zones = read_zone_version(spark, source)
    return lookup_changes(read_trips(spark, source), old_zones, new_zones)
