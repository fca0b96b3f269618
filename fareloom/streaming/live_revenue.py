"""Maintain revenue and trip counts per drop-off borough as trip files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareloom.plans.reports.borough_revenue import build_borough_report, location_totals
from fareloom.session import temporary_settings
from fareloom.sinks.results import overwrite_parquet
from fareloom.storage import join_path
from fareloom.streaming.runner import for_each_batch, start_query
from fareloom.workspace import materialize

OUTPUT_NAME = "live_borough_revenue.parquet"

# Each batch writes one file per state partition. The session default suits trips, not aggregates.
STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start the query. State is bounded to one unrounded total per location id.

    Each batch overwrites the whole report from those totals, so replays are idempotent and
    restarting with a newer zone lookup also restates historical data.
    """

    def write_report(totals_df: DataFrame) -> None:
        # Materialize first, so the state is fully updated exactly once even if the join skips rows.
        report = build_borough_report(materialize(totals_df), zones)
        overwrite_parquet(report, join_path(output_dir, OUTPUT_NAME))

    writer = for_each_batch(location_totals(trips), write_report).outputMode("complete")
    with temporary_settings(trips.sparkSession, STATE_SETTINGS):
        return start_query(writer, output_dir, OUTPUT_NAME, every_seconds)


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(output_dir, OUTPUT_NAME))
