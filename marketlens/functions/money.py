"""Exact money arithmetic.  Amounts arrive as doubles holding whole cents; jobs sum
them as integer cents, so totals do not depend on the order rows are added in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """A double amount as a whole number of cents (bigint)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(a * 100).cast("long")


def cents_to_amount(cents: Column | str) -> Column:
    """Whole cents back to a double amount: the double nearest the exact value."""
    return (F.col(cents) if isinstance(cents, str) else cents).cast("double") / 100


def mean_cents_half_up(sum_col: str, count_col: str) -> Column:
    """``sum / count`` rounded to a whole cent, halves away from zero, as a double amount.

    Done in integer arithmetic, so the rounding is exact for any count.
    """
    q = F.expr(f"(2 * abs({sum_col}) + {count_col}) div (2 * {count_col})")
    return (F.signum(F.col(sum_col)) * q) / 100


def to_decimal_cents(amount: Column | str) -> Column:
    """A double amount as ``decimal(18,2)``, rounded half away from zero."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(a, 2).cast("decimal(18,2)")
