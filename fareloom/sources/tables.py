"""Path resolution and readers for a job's input tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.clock import Period, is_on_days
from fareloom.functions.trips import PICKUP_TIME
from fareloom.sources.day_folders import (
    DAY_PARTITION_COLUMN,
    day_partition_filter,
    partitions_for_days,
)
from fareloom.sources.schemas import TRIP_SCHEMA
from fareloom.sources.zone_csv import read_zone_csv
from fareloom.storage import join_path, list_entry_names, filter_existing

TABLES = ("trips", "zones", "zone_lines", "trip_updates", "trip_lines", "deliveries")

# A directory containing <table>.parquet or <table>.csv, or a mapping of table name to location.
Source = str | Mapping[str, str]


def resolve_table_location(spark: SparkSession, source: Source, table: str) -> str:
    if not isinstance(source, Mapping):
        candidates = _candidates(str(source), table)
        return (filter_existing(spark, candidates) or candidates)[0]
    if table not in source:
        raise ValueError(f"No location is given for the table {table!r}")
    return source[table]


def input_locations(source: Source) -> list[str]:
    """Return every location that a job may read a table from."""
    if isinstance(source, Mapping):
        return list(source.values())
    return [
        location for table in TABLES for location in _candidates(str(source), table)
    ]


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a Parquet table using the schema stored in its files."""
    return spark.read.parquet(resolve_table_location(spark, source, table))


def read_trips(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Read all trips, or only those picked up in ``period``, pruning partitions where possible."""
    trips = read_table(spark, source, "trips")
    if period:
        trips = trips.filter(period.contains(col(PICKUP_TIME)))
        if DAY_PARTITION_COLUMN in trips.columns:
            trips = trips.filter(day_partition_filter(period))
    return trips.drop(DAY_PARTITION_COLUMN)


def read_trips_for_days(
    spark: SparkSession, source: Source, days: Collection[str | None]
) -> DataFrame:
    """Read trips picked up on ``days``, listing only matching partitions if partitioned by day."""
    location = resolve_table_location(spark, source, "trips")
    entries = list_entry_names(spark, location)
    if not any(name.startswith(f"{DAY_PARTITION_COLUMN}=") for name in entries):
        trips = read_trips(spark, source)
    elif partition_dirs := sorted(entries & partitions_for_days(days)):
        trips = spark.read.parquet(
            *(join_path(location, name) for name in partition_dirs)
        )
    else:
        trips = spark.read.schema(TRIP_SCHEMA).parquet()
    return trips.filter(is_on_days(col(PICKUP_TIME), days))


def read_updates(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "trip_updates")


def read_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Read the zone lookup from Parquet or CSV with a header, with all columns as strings."""
    location = resolve_table_location(spark, source, "zones")
    if is_csv(location):
        return read_zone_csv(spark, location)
    zones = spark.read.parquet(location)
    return zones.select(*(zones[name].cast("string") for name in zones.columns))


def is_csv(location: str) -> bool:
    return location.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _candidates(directory: str, table: str) -> list[str]:
    return [join_path(directory, f"{table}.{suffix}") for suffix in ("parquet", "csv")]
