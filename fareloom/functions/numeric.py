"""Numeric column helpers: NaN and infinity guards, clamping and deterministic random values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def is_finite(column_name: str) -> Column:
    """Return whether a column is finite: false for NaN and infinities, null for null."""
    return F.abs(col(column_name)) < math.inf


def is_positive(column_name: str) -> Column:
    """Return whether a column is finite and greater than zero."""
    return (col(column_name) > 0) & is_finite(column_name)


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return when(is_finite(column_name), col(column_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or intervals without floating-point error, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that, unlike ``rand``, is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53
