"""Calendar keys taken from the order date text ``yyyy-MM-dd HH:mm:ss[.f]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a readable order timestamp: date, time and an optional fraction.
ORDER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def day_of(order_date: Column | str) -> Column:
    """The calendar day ``yyyy-MM-dd``: the first ten characters of the date text."""
    return F.substring(order_date, 1, 10)


def month_of(order_date: Column | str) -> Column:
    """The month ``yyyy-MM``: the first seven characters of the date text."""
    return F.substring(order_date, 1, 7)


def date_key(order_date: Column | str) -> Column:
    """The day as the integer ``yyyyMMdd``; null when the text is null or unreadable."""
    return F.regexp_replace(day_of(order_date), "-", "").try_cast("int")


def order_timestamp(order_date: Column | str) -> Column:
    """The date text as a timestamp without time zone, null when it cannot be read."""
    text = F.col(order_date) if isinstance(order_date, str) else order_date
    return F.when(text.rlike(ORDER_TS_PATTERN), text.try_cast("timestamp_ntz"))
