"""Join an aggregate back to its source rows, broadcasting it only if it is small enough.

Spark does not know the size of an aggregate until it is computed, and by then it has also shuffled
the large side of the join. Materializing and measuring the aggregate first avoids that shuffle. An
aggregate over the limit falls back to a shuffle join, where adaptive query execution handles skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from fareloom.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.fareloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Hash table overhead per row (key and slot) and per field, excluding string and binary data.
BYTES_PER_ROW = 72
BYTES_PER_FIELD = 8


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a flat DataFrame's estimated in-memory size is within the broadcast limit."""
    row_bytes = lit(
        BYTES_PER_ROW + BYTES_PER_FIELD * len(materialized_df.columns)
    ).cast("long")
    for field in materialized_df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name!r}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    limit = materialized_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return (materialized_df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, preserving the column order of ``left_df``."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_back(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Eagerly materialize ``summary_df`` and null-safe join it to ``df``, broadcasting if small."""
    return null_safe_join(df, broadcast_if_small(materialize(summary_df)), keys, how)
