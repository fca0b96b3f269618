"""Partition layout and pruning helpers for trip tables partitioned by pickup day."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fareloom.functions.clock import Period
from fareloom.functions.trips import PICKUP_TIME, trip_date

DAY_PARTITION_COLUMN = "pickup_day"
OUTSIDE, UNKNOWN = "outside", "unknown"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_partition(delivery_period: Period) -> Column:
    """Return a trip's partition value. Out-of-period dates share one to cap the partition count."""
    pickup_time = col(PICKUP_TIME)
    return (
        when(pickup_time.isNull(), UNKNOWN)
        .when(delivery_period.contains(pickup_time), trip_date().cast("string"))
        .otherwise(OUTSIDE)
    )


def day_partition_filter(period: Period) -> Column:
    """Return a predicate matching partitions that may contain trips picked up in ``period``."""
    partition_value = col(DAY_PARTITION_COLUMN).cast("string")
    return partition_value.between(str(period.first), str(period.last)) | (
        partition_value == OUTSIDE
    )


def partitions_for_days(days: Collection[str | None]) -> set[str]:
    """Return the partition directories that may hold ``days``; None means a null pickup time."""
    null_partitions = (UNKNOWN, NULL_PARTITION) if None in days else ()
    return {
        f"{DAY_PARTITION_COLUMN}={value}"
        for value in (*filter(None, days), OUTSIDE, *null_partitions)
    }
