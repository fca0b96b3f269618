"""Measure the distribution drift of each numeric column between consecutive pickup weeks.

This surfaces a new tariff, a meter update or a vendor that stops populating a field long before
the change is large enough to affect totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnan,
    isnotnull,
    log1p,
    signum,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from fareloom.functions.clock import start_of
from fareloom.functions.numeric import is_finite
from fareloom.functions.trips import PICKUP_TIME
from fareloom.operators.histograms import value_counts
from fareloom.sources.tables import Source, read_trips
from fareloom.workspace import materialize

# Each bin is about 13% wider than the previous one. The largest double falls in bin 5678.
BINS_PER_LOG_UNIT = 8
INFINITE_BAND, NAN_BAND = 10_000, 20_000


def weekly_drift(trips: DataFrame) -> DataFrame:
    """Return current and previous row counts and ``shifted_share`` per numeric column and week.

    ``shifted_share`` is the total variation distance: the share of the week's rows that would have
    to change bins to match the previous week. It is null if the previous week has no trips.
    """
    numeric_fields = [
        field for field in trips.schema if isinstance(field.dataType, NumericType)
    ]
    binned_columns = {field.name.lower(): _bin_value(field) for field in numeric_fields}
    dated_trips = trips.filter(isnotnull(PICKUP_TIME))
    dated_trips = dated_trips.withColumn(
        "week_start", start_of("week", col(PICKUP_TIME))
    )
    histograms = materialize(
        value_counts(dated_trips, binned_columns, "band", ["week_start"])
    )

    by_week = histograms.groupBy("column_name", "week_start")
    row_counts = by_week.agg(F.sum("count").alias("row_count"))
    row_counts = row_counts.withColumn(
        "previous_row_count", _previous_week_value("row_count", "column_name")
    )
    previous_bin_count = _previous_week_value("count", "column_name", "band")
    with_previous = histograms.withColumn("previous_rows", previous_bin_count)

    share = col("count") / col("row_count")
    previous_share = zeroifnull("previous_rows") / col("previous_row_count")
    share_increase = when(share <= previous_share, 0.0).otherwise(
        share - previous_share
    )
    return (
        with_previous.join(row_counts, ["column_name", "week_start"])
        .groupBy(*row_counts.columns)
        .agg(F.sum(share_increase).alias("shifted_share"))
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return weekly_drift(read_trips(spark, source))


def _bin_value(field: StructField) -> Column:
    """Bin on a log scale; each integer (id or code), null, NaN and infinity gets its own bin."""
    if isinstance(field.dataType, IntegralType):
        return col(field.name).cast("long")
    magnitude = BINS_PER_LOG_UNIT * log1p(F.abs(field.name))
    magnitude = when(is_finite(field.name), magnitude).otherwise(INFINITE_BAND)
    return when(isnan(field.name), NAN_BAND).otherwise(
        floor(signum(field.name) * magnitude)
    )


def _previous_week_value(column: str, *keys: str) -> Column:
    date_window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
    previous_week_window = date_window.rangeBetween(-7, -7)
    return F.max(column).over(previous_week_window)
