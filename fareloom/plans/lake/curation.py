"""Build a curated table and its reports from the archive, current trips and updates."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from fareloom.functions.clock import Period
from fareloom.functions.columns import stack
from fareloom.functions.money import to_cents, cents_to_money
from fareloom.functions.numeric import finite_or_null
from fareloom.functions.trips import REPORTING_PERIOD, trip_month
from fareloom.operators.upsert import apply_updates
from fareloom.plans.lake.csv_archive import read_archive
from fareloom.plans.quality.billable import billable_trips
from fareloom.plans.quality.duplicates import deduplicate_trips
from fareloom.plans.quality.validation import QUARANTINED, with_outcome
from fareloom.plans.reports.standing import REPORTS
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA, conform_to_schema
from fareloom.sources.tables import (
    Source,
    resolve_table_location,
    read_trips,
    read_updates,
    read_zones,
)
from fareloom.sources.trip_csv import OK, parse_trip_lines
from fareloom.storage import join_path
from fareloom.workspace import materialize, materialize_partitioned

OUTPUT_NAME = "curated"
PUBLISHED_PATH = "trips.parquet"
MALFORMED_LINES_PATH = "quarantine/lines.parquet"
REJECTED_TRIPS_PATH = "quarantine/trips.parquet"

PERIOD_WITH_ARCHIVE = Period(date(2024, 1, 1), REPORTING_PERIOD.last)


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = PERIOD_WITH_ARCHIVE,
) -> DataFrame:
    """Merge, deduplicate and validate trips, net out reversals, and return stage control totals.

    Writes the published trips, their four reports, the control totals, and a quarantine of
    malformed lines and rejected trips under ``OUTPUT_NAME``. A reversal that matches several
    charges preferentially cancels one that failed validation.
    """
    curated_dir = resolve_result_location(spark, source, output_dir, OUTPUT_NAME)
    trips = conform_to_schema(read_trips(spark, source), TRIP_SCHEMA)
    zones = read_zones(spark, source)
    lines = materialize(parse_trip_lines(read_archive(spark, source)))
    is_parsed = col("status") == OK
    is_rejected = col("outcome") == QUARANTINED

    raw_trips = trips.union(lines.filter(is_parsed).select(*TRIP_COLUMNS))
    updates = read_updates(spark, source)
    all_versions = raw_trips.union(updates.select(*TRIP_COLUMNS))
    deduplicated = deduplicate_trips(
        apply_updates(raw_trips, updates), forerunner=all_versions
    )
    validated = materialize_partitioned(
        with_outcome(deduplicated, zones, period), "outcome"
    )
    # Negative totals fail validation, so reversals only occur among the rejected trips.
    netted = billable_trips(
        validated.drop("copies"),
        cancel_first=is_rejected,
        has_copies=False,
        reversals_among=is_rejected,
    )

    valid = netted.filter(~is_rejected).drop("reasons")
    invalid = netted.filter(is_rejected)
    published = overwrite_parquet(
        valid.drop("outcome"), join_path(curated_dir, PUBLISHED_PATH)
    )
    quarantined = overwrite_parquet(
        invalid.drop("outcome"), join_path(curated_dir, REJECTED_TRIPS_PATH)
    )
    overwrite_parquet(
        lines.filter(~is_parsed).drop(*TRIP_COLUMNS),
        join_path(curated_dir, MALFORMED_LINES_PATH),
    )
    curated_source = {
        "trips": join_path(curated_dir, PUBLISHED_PATH),
        "zones": resolve_table_location(spark, source, "zones"),
    }
    for report in REPORTS.values():
        report.run(spark, curated_source, curated_dir)

    stored = published.unionByName(quarantined, allowMissingColumns=True)
    unit_weight = lit(1)
    control_totals = build_control_totals(
        (raw_trips, {"delivered": unit_weight}),
        (validated, {"updated": col("copies"), "deduplicated": unit_weight}),
        (
            stored,
            {"netted": unit_weight, "published": when(isnull("reasons"), unit_weight)},
        ),
    )
    return overwrite_parquet(control_totals, join_path(curated_dir, "ledger.parquet"))


def build_control_totals(*tables: tuple[DataFrame, Mapping[str, Column]]) -> DataFrame:
    """Return row counts and finite revenue per stage and pickup month, scanning each table once.

    Each table is paired with a mapping of stage name to row weight. A null weight excludes the row.
    """
    amount_cents = zeroifnull(to_cents(finite_or_null("total_amount")))

    def build_aggregations(stage: str, weight: Column) -> dict[str, Column]:
        revenue = cents_to_money(F.sum(amount_cents * weight))
        return {
            "stage": lit(stage),
            "trip_count": F.sum(weight),
            "total_revenue": revenue,
        }

    def aggregate_stages(
        trips: DataFrame, stage_weights: Mapping[str, Column]
    ) -> DataFrame:
        per_stage = stack(
            *(build_aggregations(*stage) for stage in stage_weights.items())
        )
        return trips.groupBy(trip_month().alias("trip_month")).agg(per_stage)

    return (
        reduce(DataFrame.union, (aggregate_stages(*table) for table in tables))
        .dropna(subset="trip_count")
        .select("stage", "trip_month", "trip_count", "total_revenue")
    )
