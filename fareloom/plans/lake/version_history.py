"""Every version of each updated trip with its validity interval, for auditing past results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from fareloom.functions.trips import TRIP_KEY
from fareloom.operators.running import sample_range_bounds, with_preceding_aggregates
from fareloom.operators.upsert import PRECEDENCE_COLUMNS
from fareloom.sources.tables import Source, read_updates


def build_version_history(updates: DataFrame) -> DataFrame:
    """Deduplicate update messages and add a ``later_versions`` count and ``superseded_at`` time.

    A version is valid from ``received_at`` (inclusive) to ``superseded_at`` (exclusive), which is
    null for the current version. A message superseded within its own batch has an empty interval.
    """
    precedence = struct(*PRECEDENCE_COLUMNS)
    bounds = sample_range_bounds(updates.select(*PRECEDENCE_COLUMNS), precedence)
    messages = updates.distinct().withColumns(
        {"precedence": precedence, "versions": lit(1)}
    )
    history = with_preceding_aggregates(
        messages,
        TRIP_KEY,
        "precedence",
        bounds,
        descending=True,
        versions=F.sum,
        received_at=F.min,
    )
    return history.select(
        *updates.columns,
        zeroifnull("preceding_versions").alias("later_versions"),
        col("preceding_received_at").alias("superseded_at"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return build_version_history(read_updates(spark, source))
