"""Text layouts of result lines written by the batch jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _s(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def _amount(c: str) -> Column:
    """An amount of whole cents in plain decimals, however large, without needless zeros:
    ``12.5``, ``12345678.9``, ``3.0``."""
    exact = F.round(F.col(c), 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(F.regexp_replace(exact, r"(\.\d)0\z", "$1"), F.lit("null"))


def comma_pair(a: str, b: str) -> Column:
    """``a,b`` with the amount ``b``."""
    return F.concat(_s(a), F.lit(","), _amount(b))


def tab_pair(a: str, b: str) -> Column:
    """``a<TAB>b``"""
    return F.concat(_s(a), F.lit("\t"), _s(b))


def bracket_row(a: str, b: str) -> Column:
    """``[a,b]``, the printed form of a two-field row with the amount ``b``."""
    return F.concat(F.lit("["), _s(a), F.lit(","), _amount(b), F.lit("]"))


def nested_tuple(a: str, b: str, c: str) -> Column:
    """``((a,b),c)``, the printed form of a keyed pair whose key is a pair, with the amount ``c``."""
    return F.concat(F.lit("(("), _s(a), F.lit(","), _s(b), F.lit("),"), _amount(c), F.lit(")"))
