"""Switch the lake to a new zone lookup version and report the borough revenue restatement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fareloom import storage
from fareloom.functions.money import cents_to_money
from fareloom.functions.trips import DROPOFF_LOCATION
from fareloom.operators.zones import join_zones
from fareloom.plans.lake.zone_edition import union_zone_versions, read_zone_version
from fareloom.plans.reports import borough_revenue
from fareloom.sinks.results import (
    replace_csv,
    overwrite_parquet,
    resolve_result_location,
)
from fareloom.sources.tables import (
    Source,
    resolve_table_location,
    read_trips,
    read_zones,
)
from fareloom.workspace import materialize, resolve_output_folder

OUTPUT_NAME = "revenue_restatement.parquet"
LOOKUP_NAME = "zones.csv"
PREVIOUS_NAME = "previous_zones.parquet"

# The marker is set to SWITCHING once the old version is backed up, and DONE once it is replaced.
MARKER_NAME = "_lookup_refresh"
SWITCHING, DONE = "switching", "done"


def build_restatement(
    location_totals: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Return each borough's trip count and revenue under both the old and the new lookup."""
    lookups = union_zone_versions(old_zones, new_zones)
    joined = join_zones(
        location_totals, lookups, DROPOFF_LOCATION, ["borough", "is_new"]
    )
    version_filters = {"old": ~col("is_new"), "new": col("is_new")}
    counts = (
        F.sum(when(condition, col("trip_count")).otherwise(0)).alias(
            f"{version}_trip_count"
        )
        for version, condition in version_filters.items()
    )
    revenues = (
        cents_to_money(F.sum(when(condition, col("revenue_cents")))).alias(
            f"{version}_revenue"
        )
        for version, condition in version_filters.items()
    )
    return joined.groupBy("borough").agg(*counts, *revenues)


def run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staged lookup and borough report in ``output_dir``; return the restatement.

    Trips are scanned once for both versions. The old version is backed up as ``PREVIOUS_NAME``, so
    an interrupted refresh can be resumed and a rerun produces the same restatement.
    """
    lake_dir = resolve_output_folder(spark, output_dir)
    restatement_path, report_path, backup_path = (
        resolve_result_location(spark, source, lake_dir, name)
        for name in (OUTPUT_NAME, borough_revenue.OUTPUT_NAME, PREVIOUS_NAME)
    )
    # The old lookup is the only input this job is allowed to overwrite.
    protected_inputs = {
        table: resolve_table_location(spark, source, table)
        for table in ("trips", "zone_lines")
    }
    lookup_path = resolve_result_location(
        spark, protected_inputs, lake_dir, LOOKUP_NAME
    )
    new_zones = materialize(read_zone_version(spark, source))
    location_totals = materialize(
        borough_revenue.location_totals(read_trips(spark, source))
    )

    marker_path = storage.join_path(lake_dir, MARKER_NAME)
    if (state := storage.read_marker(spark, marker_path)) != SWITCHING:
        current_zones = read_zones(spark, source)
        if state is None or not _has_same_rows(current_zones, new_zones):
            overwrite_parquet(current_zones, backup_path)
        storage.write_marker(spark, marker_path, SWITCHING)

    old_zones = spark.read.parquet(backup_path)
    restatement = overwrite_parquet(
        build_restatement(location_totals, old_zones, new_zones), restatement_path
    )
    overwrite_parquet(
        borough_revenue.build_borough_report(location_totals, new_zones), report_path
    )
    replace_csv(new_zones, lookup_path)
    storage.write_marker(spark, marker_path, DONE)
    return restatement


def _has_same_rows(one: DataFrame, other: DataFrame) -> bool:
    if len(one.columns) != len(other.columns):
        return False
    return one.exceptAll(other).union(other.exceptAll(one)).isEmpty()
