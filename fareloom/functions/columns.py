"""Helpers for building lists of columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum of each column under its original name, for merging partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def stack(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into one output row per mapping, in a single scan of the input."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))
