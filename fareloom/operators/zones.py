"""Enrich location ids with names from the zone lookup table.

The joins have no broadcast hint: the lookup is read from a file, so Spark knows its size and
broadcasts it only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trim

from fareloom.functions.columns import alias_columns, sum_columns
from fareloom.functions.trips import DROPOFF_LOCATION, PICKUP_LOCATION, ROUTE

BOROUGH = ("borough",)
ZONE_AND_BOROUGH = ("zone", "borough")


def location_key() -> Column:
    """Cast the lookup's string id to an integer join key. Malformed ids give null and never match."""
    return trim("locationid").try_cast("int")


def join_zones(
    df: DataFrame,
    zones: DataFrame,
    location_col: str,
    zone_cols: Sequence[str] = ZONE_AND_BOROUGH,
    prefix: str = "",
    how: str = "inner",
) -> DataFrame:
    """Join each row to every zone lookup row that matches the id in ``location_col``."""
    lookup_df = zones.select(
        location_key().alias("_zone_key"),
        *(col(name).alias(prefix + name) for name in zone_cols),
    )
    return df.join(lookup_df, col(location_col) == col("_zone_key"), how).drop(
        "_zone_key"
    )


def join_route_zones(
    df: DataFrame,
    zones: DataFrame,
    zone_cols: Sequence[str] = ZONE_AND_BOROUGH,
    how: str = "inner",
) -> DataFrame:
    """Add ``pickup_<name>`` and ``dropoff_<name>`` columns for each name in ``zone_cols``."""
    with_pickup_df = join_zones(df, zones, PICKUP_LOCATION, zone_cols, "pickup_", how)
    return join_zones(
        with_pickup_df, zones, DROPOFF_LOCATION, zone_cols, "dropoff_", how
    )


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return one lookup row per location id, so that joins do not duplicate trips.

    For duplicate ids, keeps the row that sorts last by borough, zone and service zone.
    """
    max_names = F.max(struct("borough", "zone", "service_zone")).alias("names")
    return (
        zones.groupBy(location_key().cast("string").alias("locationid"))
        .agg(max_names)
        .select("locationid", "names.*")
    )


def totals_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    location_col: str,
    zone_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    how: str = "inner",
    **extra_keys: Column,
) -> DataFrame:
    """Compute trip sums and counts grouped by ``zone_cols`` and ``extra_keys``.

    Equivalent to joining and then grouping, but trips are pre-aggregated by integer location id.
    The join and the string-keyed aggregation therefore process only a few rows per location, even
    for hot keys.
    """
    location_totals_df = trips.groupBy(location_col, *alias_columns(extra_keys)).agg(
        *alias_columns(aggregates)
    )
    joined_df = join_zones(location_totals_df, zones, location_col, zone_cols, how=how)
    return joined_df.groupBy(*zone_cols, *extra_keys).agg(*sum_columns(aggregates))


def totals_by_zone_pair(
    trips: DataFrame,
    zones: DataFrame,
    zone_cols: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Like ``totals_by_zone``, but grouped by both the pickup and drop-off ``zone_cols``."""
    route_totals_df = trips.groupBy(*ROUTE).agg(*alias_columns(aggregates))
    keys = [f"{side}_{name}" for side in ("pickup", "dropoff") for name in zone_cols]
    return (
        join_route_zones(route_totals_df, zones, zone_cols)
        .groupBy(*keys)
        .agg(*sum_columns(aggregates))
    )
