"""Helpers for summing monetary amounts without accumulating floating-point error.

Input amounts are doubles. Summing values such as 0.1 directly accumulates error with the row count,
and casting each one to decimal costs several times as much as the scan. Scaled to cents, amounts
are integers except for the least significant bit, which the first few additions round away, and
doubles add integers exactly beyond the range of ``MONEY``. Row order can affect the total's cents
only if a partial sum exceeds 9e13, for example when extreme amounts cancel out.
"""

from pyspark.sql import Column

MONEY = "decimal(15,2)"
CENT = 0.01


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, preserving fractional cents, NaN and infinities."""
    return amount * 100


def cents_to_money(cents: Column) -> Column:
    """Convert cents to ``MONEY``, rounding half away from zero; null if non-finite or on overflow.

    The first cast only removes floating-point noise, so that an exact half cent rounds correctly.
    """
    return (cents.try_cast("decimal(24,6)") / 100).try_cast(MONEY)


def to_money(amount: Column) -> Column:
    """Cast a single amount to ``MONEY``, with the same rounding as for sums."""
    return amount.try_cast(MONEY)
