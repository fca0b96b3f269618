"""Read a new version of the zone lookup and show which of its IDs are valid join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareloom.operators.zones import ZONE_AND_BOROUGH, location_key
from fareloom.sources.tables import Source, is_csv, resolve_table_location, read_table
from fareloom.sources.zone_csv import parse_zone_lines, read_raw_zone_csv


def read_zone_version(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``zone_lines`` as a zone lookup from either a CSV file or a table of raw lines."""
    location = resolve_table_location(spark, source, "zone_lines")
    if is_csv(location):
        return read_raw_zone_csv(spark, location)
    return parse_zone_lines(read_table(spark, source, "zone_lines"))


def union_zone_versions(old_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Union the IDs and names of two lookup versions, flagging each row with ``is_new``."""
    old, new = (
        zones.select("locationid", *ZONE_AND_BOROUGH, lit(is_new).alias("is_new"))
        for zones, is_new in ((old_zones, False), (new_zones, True))
    )
    return old.unionByName(new)


def run(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's four string fields and the ``location_key`` used to join to trips."""
    return read_zone_version(spark, source).withColumn("location_key", location_key())
