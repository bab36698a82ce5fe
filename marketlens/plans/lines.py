"""Line-level jobs: per-order aggregates, ranking of lines within an order, global
line totals and the department of each line.

Line copies are collapsed on the line id (unique, so that shuffle cannot skew);
per-order sums then combine map-side before the shuffle on the order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import money
from marketlens.operators import dedup, joins, ranking
from marketlens.session import new_run_dir
from marketlens.sources import sinks
from marketlens.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


def _per_order(spark, data_dir):
    lines = dedup.distinct_lines(
        _lines(spark, data_dir).select("order_item_order_id", "order_item_id",
                                       "order_item_subtotal"))
    return lines.withColumn("cents", money.to_cents("order_item_subtotal"))


def order_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of line subtotals per order id found in the lines."""
    return (_per_order(spark, data_dir).groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(money.cents_to_amount(F.sum("cents")).alias("revenue")))


def order_min_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest line subtotal per order id.  Copies cannot change a minimum, so no dedup."""
    return (_lines(spark, data_dir).groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.min("order_item_subtotal").alias("min_subtotal")))


def order_revenue_and_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id, the revenue and the number of distinct lines, in one aggregate."""
    return (_per_order(spark, data_dir).groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(money.cents_to_amount(F.sum("cents")).alias("revenue"),
                 F.count("*").alias("item_count")))


def order_revenue_and_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id, the revenue and the true largest subtotal (negative if all are)."""
    return (_per_order(spark, data_dir).groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(money.cents_to_amount(F.sum("cents")).alias("revenue"),
                 F.max("order_item_subtotal").alias("max_subtotal")))


def order_items_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with its 1-based place in its order, highest subtotal first,
    null subtotals last, ties by line id.  An order's lines may be sorted by several
    tasks, so a very large order overloads none."""
    order = [F.col("order_item_subtotal").desc_nulls_last(), F.col("order_item_id")]
    lines = _per_order(spark, data_dir).select(
        F.col("order_item_order_id").alias("order_id"), "order_item_id", "order_item_subtotal")
    return ranking.with_group_position(spark, lines, "order_id", order,
                                       new_run_dir(spark, "order_items_ranked"))


def largest_item_subtotal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest line subtotal of all lines, one row."""
    return _lines(spark, data_dir).agg(F.max("order_item_subtotal").alias("max_subtotal"))


def total_item_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of all distinct lines' subtotals and the number of distinct lines."""
    return _per_order(spark, data_dir).agg(money.cents_to_amount(F.sum("cents")).alias("total_subtotal"),
                                           F.count("*").alias("line_count"))


def global_line_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact sum and mean of the distinct lines' subtotals in one row; the mean
    is taken over non-null subtotals and rounded half away from zero to cents."""
    totals = _per_order(spark, data_dir).agg(F.count("*").alias("n"), F.count("cents").alias("k"),
                                             F.sum("cents").alias("cents"))
    return totals.select(
        F.col("n").alias("line_count"),
        money.cents_to_amount("cents").alias("total_subtotal"),
        F.when(F.col("k") > 0, money.mean_cents_half_up("cents", "k")).alias("mean_subtotal"))


def product_departments_from_files(spark: SparkSession, products: DataFrame,
                                   categories_csv: str, departments_json: str) -> DataFrame:
    """Resolve products to departments with the categories given as headerless
    comma-separated lines and the departments as JSON lines, both read under their
    declared schemas."""
    from marketlens.sources import files, schemas
    categories = files.read_delimited(spark, categories_csv, schemas.CATEGORIES)
    departments = files.read_json_lines(spark, departments_json, schemas.DEPARTMENTS)
    return joins.product_departments(products, categories, departments)


def product_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (product id, department name) of fully resolved products."""
    products, categories, departments = (read_table(spark, data_dir, n) for n in
                                         ("products", "categories", "departments"))
    return joins.product_departments(products, categories, departments)


def items_with_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with its product's department name, null when unresolved.

    Spark broadcasts the product-to-department lookup if it is small enough by its size in
    bytes; the number of lines without a department is printed.
    """
    products, categories, departments = (read_table(spark, data_dir, n) for n in
                                         ("products", "categories", "departments"))
    lines = _lines(spark, data_dir).select("order_item_id", "order_item_order_id", "order_item_product_id",
                                           "order_item_subtotal").distinct()
    lookup = joins.product_department_lookup(products, categories, departments)
    result = joins.with_department(lines, lookup, on_missing="keep").select(
        "order_item_id", "order_item_order_id", "order_item_product_id",
        "order_item_subtotal", "department_name")
    table = sinks.materialize(spark, result, new_run_dir(spark, "items_with_department"))
    print(f"lines without a department: {lines_without_department(table)}")
    return table


def lines_without_department(items: DataFrame) -> int:
    """How many lines of an ``items_with_department`` result lack a department."""
    return items.where(F.col("department_name").isNull()).count()


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

_DISTINCT_LINES = """l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal,
       CAST(ROUND(order_item_subtotal * 100) AS BIGINT) AS cents FROM order_lines)"""

ORDER_REVENUE_SQL = f"""WITH {_DISTINCT_LINES}
SELECT order_item_order_id AS order_id, CAST(SUM(cents) AS DOUBLE) / 100 AS revenue
FROM l GROUP BY 1"""

ORDER_MIN_ITEM_SQL = """SELECT order_item_order_id AS order_id,
MIN(order_item_subtotal) AS min_subtotal FROM order_lines GROUP BY 1"""

ORDER_REVENUE_AND_COUNT_SQL = f"""WITH {_DISTINCT_LINES}
SELECT order_item_order_id AS order_id, CAST(SUM(cents) AS DOUBLE) / 100 AS revenue,
       COUNT(*) AS item_count FROM l GROUP BY 1"""

ORDER_REVENUE_AND_MAX_SQL = f"""WITH {_DISTINCT_LINES}
SELECT order_item_order_id AS order_id, CAST(SUM(cents) AS DOUBLE) / 100 AS revenue,
       MAX(order_item_subtotal) AS max_subtotal FROM l GROUP BY 1"""

ORDER_ITEMS_RANKED_SQL = f"""WITH {_DISTINCT_LINES}
SELECT order_item_order_id AS order_id, order_item_id, order_item_subtotal,
       CAST(ROW_NUMBER() OVER (PARTITION BY order_item_order_id
            ORDER BY order_item_subtotal DESC NULLS LAST, order_item_id) AS INTEGER) AS position
FROM l"""

GLOBAL_LINE_STATS_SQL = f"""WITH {_DISTINCT_LINES}
SELECT COUNT(*) AS line_count, CAST(SUM(cents) AS DOUBLE) / 100 AS total_subtotal,
       CAST(SIGN(SUM(cents)) * ((2 * ABS(SUM(cents)) + COUNT(cents)) // (2 * COUNT(cents)))
            AS DOUBLE) / 100 AS mean_subtotal
FROM l"""

LARGEST_ITEM_SUBTOTAL_SQL = "SELECT MAX(order_item_subtotal) AS max_subtotal FROM order_lines"

TOTAL_ITEM_REVENUE_SQL = f"""WITH {_DISTINCT_LINES}
SELECT CAST(SUM(cents) AS DOUBLE) / 100 AS total_subtotal, COUNT(*) AS line_count FROM l"""

PRODUCT_DEPARTMENTS_SQL = """
SELECT DISTINCT p.product_id, d.department_name
FROM products p
JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
"""

ITEMS_WITH_DEPARTMENT_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
                  order_item_subtotal FROM order_lines),
dept AS (
  SELECT p.product_id, d.department_name
  FROM products p
  JOIN categories c ON c.category_id = p.product_category_id
  JOIN departments d ON d.department_id = c.category_department_id)
SELECT l.order_item_id, l.order_item_order_id, l.order_item_product_id, l.order_item_subtotal,
       dept.department_name
FROM l LEFT JOIN dept ON dept.product_id = l.order_item_product_id
"""


def partition_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each partition of the order lines as read: a skew report of the scan."""
    from marketlens.operators.skew import partition_row_counts
    return partition_row_counts(_lines(spark, data_dir))
