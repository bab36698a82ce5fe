"""Orders with their lines as one stored table laid out by month.

The join is paid for once, when a month is loaded.  Later jobs read orders and lines side by
side without a shuffle, and only the months they ask for: each lies in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import dates, money
from marketlens.operators import dedup
from marketlens.session import new_run_dir
from marketlens.sources.tables import retail

MONTH_FOLDER = "month_folder"


def _folder(month: Column) -> Column:
    """The folder of a month.  Null has one of its own, apart from an empty text."""
    return F.coalesce(F.concat(F.lit("month-"), month), F.lit("none"))


def orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with each of its lines, or one row without line fields."""
    same = F.col("order_id") == F.col("order_item_order_id")
    # Orders without an id join nothing.  With them apart, both joins use one shuffle of the others.
    known = orders.where("order_id is not null")
    # An inner join can split an order with very many lines; an outer one could not.
    with_lines = known.join(lines, same)
    without = known.join(lines.select("order_item_order_id").distinct(), same, "left_anti")
    return (with_lines.unionByName(without, allowMissingColumns=True)
            .unionByName(orders.where("order_id is null"), allowMissingColumns=True))


def load_months(orders: DataFrame, lines: DataFrame, path: str, months: Sequence[str | None] | None = None) -> None:
    """Store the orders of ``months``, all by default, with their lines at ``path``.

    A month is the first seven characters of ``order_date``; None stands for orders without a
    date.  What the store holds for these months is replaced, and other months stay as they are, so
    loading the same data again changes nothing.  Copies of a row count once.  An order
    without lines has one row without line fields; lines of missing orders are left out.
    """
    orders = dedup.distinct_orders(orders)
    if months is not None:
        orders = orders.where(F.coalesce(dates.month_of("order_date").isin([m for m in months if m is not None]), F.lit(None in months)))
    (orders_with_lines(orders, dedup.distinct_lines(lines))
     .withColumn(MONTH_FOLDER, _folder(dates.month_of("order_date"))).hint("rebalance", MONTH_FOLDER)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_FOLDER).parquet(path))


def read_months(spark: SparkSession, path: str, months: Sequence[str | None] | None = None) -> DataFrame:
    """Stored orders with their lines, of all months or of ``months`` only, whose files alone
    are opened."""
    stored = spark.read.parquet(path)
    if months is not None:
        stored = stored.where(F.col(MONTH_FOLDER).isin(["none" if m is None else f"month-{m}" for m in months]))
    return stored.drop(MONTH_FOLDER)


def month_totals(stored: DataFrame) -> DataFrame:
    """Orders, lines and their value for each stored month.  Lines are summed per order in each
    task before they are shuffled."""
    per_order = stored.groupBy(dates.month_of("order_date").alias("order_month"), "order_id").agg(
        F.count("order_item_id").alias("lines"), F.sum(money.to_cents("order_item_subtotal")).alias("cents"))
    return per_order.groupBy("order_month").agg(
        F.count("*").alias("order_count"), F.sum("lines").alias("line_count"),
        money.cents_to_amount(F.sum("cents")).alias("order_value"))


def monthly_order_store_job(spark: SparkSession, data_dir: str, months: Sequence[str | None] | None = None,
                            path: str | None = None) -> DataFrame:
    """Load ``months`` into the store at ``path``, a new one by default, and report each month
    that it then holds."""
    path = path or f"{new_run_dir(spark, 'order_store')}/orders"
    load_months(*retail(spark, data_dir, "shop_orders", "order_lines"), path, months)
    return month_totals(read_months(spark, path))


# ------------------------------- the same result stated in SQL (DuckDB), for the tests

MONTHLY_ORDER_STORE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT substr(order_date, 1, 7) AS order_month, COUNT(DISTINCT order_id) AS order_count,
       COUNT(order_item_id) AS line_count,
       CAST(SUM(CAST(round(order_item_subtotal * 100) AS BIGINT)) AS DOUBLE) / 100 AS order_value
FROM o LEFT JOIN l ON order_item_order_id = order_id GROUP BY 1"""
