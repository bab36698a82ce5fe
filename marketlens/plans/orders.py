"""Order-level jobs: status and month filters, status counts, date keys, joins of
orders with their lines, and an exact-size random sample of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import dates, money
from marketlens.operators import dedup, filters, sampling
from marketlens.plans.revenue import order_totals
from marketlens.sources.files import table_from_values
from marketlens.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]

# What each order status means for revenue.
STAGES = [
    ("COMPLETE", "earned"),
    ("CLOSED", "earned"),
    ("PENDING", "open"),
    ("PENDING_PAYMENT", "open"),
    ("PROCESSING", "open"),
    ("PAYMENT_REVIEW", "open"),
    ("ON_HOLD", "open"),
    ("CANCELED", "lost"),
    ("SUSPECTED_FRAUD", "lost"),
]


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "shop_orders")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


def completed_orders_job(spark: SparkSession, data_dir: str,
                         status: str = filters.COMPLETE) -> DataFrame:
    """Distinct orders whose status is exactly ``COMPLETE``."""
    return dedup.distinct_orders(filters.with_status(_orders(spark, data_dir), status))


def orders_in_month_job(spark: SparkSession, data_dir: str, month: str = "2013-08") -> DataFrame:
    """Distinct orders placed in one month, any status."""
    return dedup.distinct_orders(filters.in_month(_orders(spark, data_dir), month))


def closed_or_complete_orders_in_month_job(spark: SparkSession, data_dir: str,
                                           month: str = "2013-09") -> DataFrame:
    """Distinct orders of one month whose status is exactly COMPLETE or CLOSED."""
    return dedup.distinct_orders(filters.statuses_in_month(_orders(spark, data_dir), month))


def distinct_order_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct status values as stored (null is one value)."""
    return _orders(spark, data_dir).select("order_status").distinct()


def orders_per_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct orders per status value as stored."""
    return (_orders(spark, data_dir).groupBy("order_status")
            .agg(F.count_distinct("order_id").alias("order_count")))


def daily_order_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per calendar day and status value."""
    return (filters.dated(_orders(spark, data_dir))
            .groupBy(dates.day_of("order_date").alias("order_date"), "order_status")
            .agg(F.count_distinct("order_id").alias("order_count")))


def order_date_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order's day as the integer ``yyyyMMdd``."""
    return (dedup.distinct_orders(_orders(spark, data_dir).select("order_id", "order_date"))
            .select("order_id", dates.date_key("order_date").alias("date_key")))


def _distinct_lines(spark, data_dir, *cols):
    return dedup.distinct_lines(
        _lines(spark, data_dir).select("order_item_order_id", "order_item_id", *cols))


def order_item_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line of an existing order with the order's day and its subtotal."""
    orders = dedup.distinct_orders(_orders(spark, data_dir).select("order_id", "order_date"))
    lines = _distinct_lines(spark, data_dir, "order_item_subtotal").withColumnRenamed(
        "order_item_order_id", "order_id")
    return (lines.join(orders, "order_id", "inner")
            .select("order_item_id", "order_id", dates.day_of("order_date").alias("order_day"),
                    "order_item_subtotal"))


def orders_with_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order with each of its lines; an order without lines once, with nulls.

    Written as an inner join plus the orders without lines, not as a left outer join:
    adaptive execution can split a hot order's lines in an inner join, but not on the
    non-preserved side of an outer join.  The anti-join side holds distinct order ids
    only, which collapse map-side however many lines an order has.
    """
    orders = dedup.distinct_orders(_orders(spark, data_dir))
    lines = _distinct_lines(spark, data_dir, "order_item_subtotal").withColumnRenamed(
        "order_item_order_id", "order_id")
    matched = orders.join(lines, "order_id", "inner")
    line_orders = lines.select("order_id").distinct()
    alone = (orders.join(line_orders, "order_id", "left_anti")
             .withColumn("order_item_id", F.lit(None).cast("long"))
             .withColumn("order_item_subtotal", F.lit(None).cast("double")))
    cols = [*ORDER_COLUMNS, "order_item_id", "order_item_subtotal"]
    return matched.select(*cols).unionByName(alone.select(*cols))


def items_with_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line with its order's fields, null when the order does not exist."""
    orders = dedup.distinct_orders(_orders(spark, data_dir)).withColumnRenamed(
        "order_id", "order_item_order_id")
    lines = _distinct_lines(spark, data_dir, "order_item_subtotal")
    return (lines.join(orders, "order_item_order_id", "left")
            .select("order_item_id", "order_item_order_id", "order_item_subtotal",
                    "order_date", "order_customer_id", "order_status"))


def orders_without_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole distinct orders whose id appears in no line (an anti-join, not an outer join)."""
    orders = dedup.distinct_orders(_orders(spark, data_dir))
    line_orders = (_lines(spark, data_dir)
                   .select(F.col("order_item_order_id").alias("order_id")).distinct())
    return orders.join(line_orders, "order_id", "left_anti")


def sample_orders_with_replacement_job(spark: SparkSession, data_dir: str, n: int = 100,
                                       seed: int = 1234) -> DataFrame:
    """Exactly ``n`` distinct orders drawn uniformly with replacement; ``draw`` numbers them."""
    return sampling.sample_with_replacement(_orders(spark, data_dir), "order_id", n, seed)


def _plain_status(status: str) -> F.Column:
    """A status without spaces around it, in upper case (ASCII letters only), and with
    underscores for inner spaces."""
    return F.translate(F.trim(status), " abcdefghijklmnopqrstuvwxyz", "_ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def order_value_by_stage_job(spark: SparkSession, data_dir: str,
                             stages: list[tuple[str, str]] | None = None) -> DataFrame:
    """Number and value of dated orders per month and stage, by a list of ``(status, stage)``.

    Statuses match however they are spelled; others, and null, are ``unknown``.  The value is
    null if no order of the group has a line with a subtotal.  Lines are summed per order
    before they meet the orders.
    """
    listed = (table_from_values(spark, STAGES if stages is None else stages, "status string, stage string")
              .groupBy(_plain_status("status").alias("status")).agg(F.min("stage").alias("stage")))
    orders = filters.dated(_orders(spark, data_dir)).select(
        "order_id", dates.month_of("order_date").alias("order_month"), _plain_status("order_status").alias("status"))
    return (orders.distinct().join(listed, "status", "left")
            .join(order_totals(_lines(spark, data_dir)), "order_id", "left")
            .groupBy("order_month", F.coalesce("stage", F.lit("unknown")).alias("stage"))
            .agg(F.count("*").alias("order_count"), money.cents_to_amount(F.sum("total_cents")).alias("order_value")))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

COMPLETED_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders WHERE order_status = 'COMPLETE'"

ORDERS_IN_MONTH_SQL = ("SELECT DISTINCT * FROM shop_orders "
                       "WHERE substr(order_date, 1, 7) = '2013-08'")

CLOSED_OR_COMPLETE_ORDERS_IN_MONTH_SQL = (
    "SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED') "
    "AND substr(order_date, 1, 7) = '2013-09'")

DISTINCT_ORDER_STATUSES_SQL = "SELECT DISTINCT order_status FROM shop_orders"

ORDERS_PER_STATUS_SQL = ("SELECT order_status, COUNT(DISTINCT order_id) AS order_count "
                         "FROM shop_orders GROUP BY 1")

DAILY_ORDER_STATUS_COUNTS_SQL = (
    "SELECT substr(order_date, 1, 10) AS order_date, order_status, "
    "COUNT(DISTINCT order_id) AS order_count FROM shop_orders "
    "WHERE order_date IS NOT NULL GROUP BY 1, 2")

ORDER_DATE_KEYS_SQL = (
    "SELECT DISTINCT order_id, "
    "TRY_CAST(replace(substr(order_date, 1, 10), '-', '') AS INTEGER) AS date_key "
    "FROM shop_orders")

ORDER_ITEM_DATES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_lines)
SELECT l.order_item_id, o.order_id, substr(o.order_date, 1, 10) AS order_day,
       l.order_item_subtotal
FROM l JOIN o ON o.order_id = l.order_item_order_id
"""

ORDERS_WITH_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_lines)
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status,
       l.order_item_id, l.order_item_subtotal
FROM o LEFT JOIN l ON l.order_item_order_id = o.order_id
"""

ITEMS_WITH_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_lines)
SELECT l.order_item_id, l.order_item_order_id, l.order_item_subtotal,
       o.order_date, o.order_customer_id, o.order_status
FROM l LEFT JOIN o ON o.order_id = l.order_item_order_id
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT * FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_item_order_id = o.order_id)
"""

ORDER_VALUE_BY_STAGE_SQL = """
WITH o AS (SELECT DISTINCT order_id, substr(order_date, 1, 7) AS order_month,
                  replace(upper(trim(order_status)), ' ', '_') AS status
           FROM shop_orders WHERE order_date IS NOT NULL),
v AS (SELECT order_item_order_id AS order_id, SUM(cents) AS cents
      FROM (SELECT DISTINCT order_item_id, order_item_order_id,
                   CAST(ROUND(order_item_subtotal * 100) AS BIGINT) AS cents FROM order_lines) GROUP BY 1)
SELECT order_month,
       CASE WHEN status IN ('COMPLETE', 'CLOSED') THEN 'earned'
            WHEN status IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'PAYMENT_REVIEW', 'ON_HOLD') THEN 'open'
            WHEN status IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 'lost' ELSE 'unknown' END AS stage,
       COUNT(*) AS order_count, CAST(SUM(cents) AS DOUBLE) / 100 AS order_value
FROM o LEFT JOIN v USING (order_id) GROUP BY 1, 2"""
