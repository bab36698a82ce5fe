"""Row filters on orders and products.  All are plain column predicates, so Catalyst
pushes them into the Parquet scan (prefix tests become ``StringStartsWith``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETE = "COMPLETE"
CLOSED = "CLOSED"


def with_status(orders: DataFrame, *statuses: str) -> DataFrame:
    """Orders whose status equals one of ``statuses`` exactly (case and spaces count)."""
    return orders.where(F.col("order_status").isin(list(statuses)))


def in_month(orders: DataFrame, month: str) -> DataFrame:
    """Orders whose date text starts with the month ``yyyy-MM``; null dates never match."""
    return orders.where(F.col("order_date").startswith(month))


def statuses_in_month(orders: DataFrame, month: str, statuses=(COMPLETE, CLOSED)) -> DataFrame:
    return in_month(with_status(orders, *statuses), month)


def dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def priced(products: DataFrame) -> DataFrame:
    """Products that carry a price (a price of 0 counts); every price ranking starts here."""
    return products.where(F.col("product_price").isNotNull())


def without_token(tokens: DataFrame, token: str, column: str = "token") -> DataFrame:
    """Drop every occurrence of one token, compared exactly; other repeats stay."""
    return tokens.where(F.col(column) != F.lit(token))
