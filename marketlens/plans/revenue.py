"""Revenue of completed orders: per order, per day, per department and per product.

Money is summed as integer cents.  Copies are collapsed by aggregates with a map-side
partial step.  Aggregates run before joins wherever the result allows (per order
before the join with orders, per day and product before the department lookup), so
the best-selling product, which holds a tenth of all lines, is combined inside each
task instead of flowing through a join; joins of whole lines with orders are shuffle
joins that adaptive execution splits when one order id is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import formats, money
from marketlens.operators import dedup, filters, joins
from marketlens.session import new_run_dir
from marketlens.sources import sinks
from marketlens.sources.tables import read_table


def completed_order_days(orders: DataFrame, period_chars: int = 10,
                         status: str = filters.COMPLETE) -> DataFrame:
    """``(order_id, period)`` of distinct dated orders with exactly ``status``;
    ``period`` is the first ``period_chars`` characters of the date text."""
    return dedup.distinct_orders(
        filters.dated(filters.with_status(orders, status))
        .select("order_id", F.substring("order_date", 1, period_chars).alias("period")))


def completed_order_ids(orders: DataFrame, status: str = filters.COMPLETE) -> DataFrame:
    """Distinct ids of orders with exactly ``status``, dated or not."""
    return dedup.distinct_orders(filters.with_status(orders, status).select("order_id"))


def line_cents(lines: DataFrame) -> DataFrame:
    """Distinct lines as ``(order_id, order_item_id, product_id, cents)``."""
    return (dedup.distinct_lines(
        lines.select("order_item_order_id", "order_item_id", "order_item_product_id",
                     "order_item_subtotal"))
        .select(F.col("order_item_order_id").alias("order_id"), "order_item_id",
                F.col("order_item_product_id").alias("product_id"),
                money.to_cents("order_item_subtotal").alias("cents")))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order id: ``total_cents`` (null when every subtotal is null), ``line_count``."""
    return (line_cents(lines).groupBy("order_id")
            .agg(F.sum("cents").alias("total_cents"), F.count("*").alias("line_count")))


def daily_average_order_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean order total of completed orders per day, half-up to cents, newest day first.

    Orders without lines, or whose lines all lack a subtotal, do not count; lines of
    unknown orders are ignored by the inner join.
    """
    return daily_average_rows(orders, lines).orderBy(F.col("order_date").desc())


def daily_average_rows(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``daily_average_order_revenue`` in no particular order."""
    totals = order_totals(lines).where(F.col("total_cents").isNotNull())
    per_day = (completed_order_days(orders).join(totals, "order_id", "inner")
               .groupBy(F.col("period").alias("order_date"))
               .agg(F.sum("total_cents").alias("sum_cents"), F.count("*").alias("orders")))
    return per_day.select("order_date",
                          money.mean_cents_half_up("sum_cents", "orders").alias("avg_revenue"))


def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum of completed orders' line subtotals per day, oldest day first."""
    return daily_revenue_rows(orders, lines).orderBy("order_date")


def daily_revenue_rows(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``daily_revenue`` in no particular order."""
    per_day = (completed_order_days(orders).join(order_totals(lines), "order_id", "inner")
               .groupBy(F.col("period").alias("order_date"))
               .agg(F.sum("total_cents").alias("cents")))
    return per_day.select("order_date", money.cents_to_amount("cents").alias("revenue"))


def revenue_by_department(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          categories: DataFrame, departments: DataFrame,
                          period_chars: int = 10) -> DataFrame:
    """Per period and department name (null when unresolved): ``cents`` and ``lines``.

    Lines are summed per period and product before the department lookup, so the
    lookup joins one row per day and product, not one per line.
    """
    per_product = (completed_order_days(orders, period_chars)
                   .join(line_cents(lines), "order_id", "inner")
                   .groupBy("period", "product_id")
                   .agg(F.sum("cents").alias("cents"), F.count("*").alias("lines")))
    lookup = joins.product_department_lookup(products, categories, departments)
    return (per_product.join(lookup, "product_id", "left")
            .groupBy("period", "department_name")
            .agg(F.sum("cents").alias("cents"), F.sum("lines").alias("lines")))


def top_products_by_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            k: int = 10) -> DataFrame:
    """The ``k`` products with the highest completed-order revenue, with their names.

    Revenue is summed per product with map-side partial aggregation; only the top
    ``k`` rows (a per-task top-k merged into one) reach the name lookup.
    """
    per_product = (completed_order_ids(orders).join(line_cents(lines), "order_id", "inner")
                   .groupBy("product_id").agg(F.sum("cents").alias("cents"))
                   .where(F.col("cents").isNotNull()))
    top = per_product.orderBy(F.col("cents").desc(), F.col("product_id")).limit(k)
    # Only the top products' own rows are shuffled or joined, however large the catalogue.
    names = (products.select("product_id", "product_name")
             .join(F.broadcast(top.select("product_id")), "product_id", "left_semi"))
    return (top.join(names, "product_id", "left")
            .select(F.row_number().over(_by_revenue()).cast("int").alias("position"),
                    "product_id", "product_name",
                    money.cents_to_amount("cents").alias("revenue"))
            .orderBy("position"))


def _by_revenue():
    from pyspark.sql import Window
    return Window.orderBy(F.col("cents").desc(), F.col("product_id"))


def revenue_counters(orders: DataFrame, lines: DataFrame,
                     status: str = filters.COMPLETE) -> DataFrame:
    """The five record counters of the daily average revenue job, as one row.

    Each is an aggregate over the inputs, so a retried task cannot count twice.
    ``merges`` is the number of distinct lines minus the number of distinct order ids
    among the lines: how many line totals were folded into an existing order total.
    """
    o = orders.agg(
        F.count("*").alias("orders_read"),
        F.count_distinct(F.when(F.col("order_status") == status, F.col("order_id")))
        .alias("orders_completed"))
    # Two global distinct counts: each is combined map-side per value, so a hot order
    # id contributes one row per task instead of gathering its lines in one task.
    li = lines.agg(F.count("*").alias("items_read"),
                   (F.count_distinct("order_item_id")
                    - F.count_distinct("order_item_order_id")).alias("merges"))
    both = (o.select("orders_read", "orders_completed",
                     F.lit(None).cast("long").alias("items_read"),
                     F.lit(None).cast("long").alias("merges"))
            .unionByName(li.select(F.lit(None).cast("long").alias("orders_read"),
                                   F.lit(None).cast("long").alias("orders_completed"),
                                   F.col("items_read").cast("long"),
                                   F.col("merges").cast("long"))))
    m = both.agg(*[F.max(c).alias(c) for c in
                   ("orders_read", "orders_completed", "items_read", "merges")])
    return m.select(
        F.coalesce("orders_read", F.lit(0)).cast("long").alias("orders_read"),
        F.coalesce("orders_completed", F.lit(0)).cast("long").alias("orders_completed"),
        F.coalesce("orders_completed", F.lit(0)).cast("long").alias("orders_projected"),
        F.coalesce("items_read", F.lit(0)).cast("long").alias("items_read"),
        F.coalesce("merges", F.lit(0)).cast("long").alias("merges"))


# ---------------------------------------------------------------------------- jobs


def _inputs(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def daily_average_order_revenue_job(spark: SparkSession, data_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Flagship job: compute the daily average order revenue, keep it as a table and
    write it as ``yyyy-MM-dd,avg`` text lines to ``<output>/lines``, replacing earlier
    output.  Both inputs are resolved first, so a missing one stops the job before
    any work."""
    orders, lines = _inputs(spark, data_dir, "shop_orders", "order_lines")
    out = output_dir or new_run_dir(spark, "daily_average_order_revenue")
    result = sinks.materialize(spark, daily_average_rows(orders, lines), sinks.run_path(out, "table"))
    ordered = result.orderBy(F.col("order_date").desc())
    sinks.write_lines(ordered, formats.comma_pair("order_date", "avg_revenue"), f"{out}/lines")
    return ordered


def daily_revenue_job(spark: SparkSession, data_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Daily revenue of completed orders, also written as ``[yyyy-MM-dd,revenue]`` lines."""
    orders, lines = _inputs(spark, data_dir, "shop_orders", "order_lines")
    out = output_dir or new_run_dir(spark, "daily_revenue")
    result = sinks.materialize(spark, daily_revenue_rows(orders, lines), sinks.run_path(out, "table"))
    ordered = result.orderBy("order_date")
    sinks.write_lines(ordered, formats.bracket_row("order_date", "revenue"), f"{out}/lines")
    return ordered


def _department_revenue(spark, data_dir, period_chars, period_name):
    tables = _inputs(spark, data_dir, "shop_orders", "order_lines", "products",
                     "categories", "departments")
    return (revenue_by_department(*tables, period_chars=period_chars)
            .withColumnRenamed("period", period_name))


def daily_revenue_by_department_job(spark: SparkSession, data_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Daily revenue per department name, written as ``((day,department),revenue)`` lines.

    Lines whose product, category or department is missing are kept under a null
    department; their number is printed and written to ``<output>/unresolved``.
    """
    out = output_dir or new_run_dir(spark, "daily_revenue_by_department")
    table = sinks.materialize(spark, _department_revenue(spark, data_dir, 10, "order_date"),
                              sinks.run_path(out, "table"))
    unresolved = table.where(F.col("department_name").isNull()).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines_without_department"))
    unresolved.write.mode("overwrite").json(f"{out}/unresolved")
    print(f"lines of completed orders without a department: "
          f"{spark.read.json(f'{out}/unresolved').first()[0]}")
    result = (table.select("order_date", "department_name",
                           money.cents_to_amount("cents").alias("revenue"))
              .orderBy(F.col("order_date"), F.col("department_name").asc_nulls_last()))
    sinks.write_lines(result, formats.nested_tuple("order_date", "department_name", "revenue"),
                      f"{out}/lines")
    return result


def monthly_revenue_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of completed orders per month and department name."""
    return (_department_revenue(spark, data_dir, 7, "order_month")
            .select("order_month", "department_name",
                    money.cents_to_amount("cents").alias("revenue")))


def top_products_by_revenue_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    orders, lines, products = _inputs(spark, data_dir, "shop_orders", "order_lines", "products")
    return top_products_by_revenue(orders, lines, products, k)


def revenue_job_metrics_job(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Run the daily average revenue job and report its record counters as one row."""
    out = output_dir or new_run_dir(spark, "revenue_job_metrics")
    daily_average_order_revenue_job(spark, data_dir, f"{out}/revenue")
    orders, lines = _inputs(spark, data_dir, "shop_orders", "order_lines")
    return sinks.materialize(spark, revenue_counters(orders, lines), sinks.run_path(out, "metrics"))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

_COMPLETED = """completed AS (
  SELECT DISTINCT order_id, order_date FROM shop_orders
  WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL),
lines AS (
  SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
         CAST(ROUND(order_item_subtotal * 100) AS BIGINT) AS cents
  FROM order_lines)"""

DAILY_AVERAGE_ORDER_REVENUE_SQL = f"""
WITH {_COMPLETED},
totals AS (
  SELECT order_item_order_id AS order_id, SUM(cents) AS cents FROM lines
  GROUP BY 1 HAVING SUM(cents) IS NOT NULL)
SELECT substr(c.order_date, 1, 10) AS order_date,
       CAST(SIGN(SUM(t.cents)) * ((2 * ABS(SUM(t.cents)) + COUNT(*)) // (2 * COUNT(*)))
            AS DOUBLE) / 100 AS avg_revenue
FROM completed c JOIN totals t USING (order_id)
GROUP BY 1 ORDER BY 1 DESC
"""

DAILY_REVENUE_SQL = f"""
WITH {_COMPLETED}
SELECT substr(c.order_date, 1, 10) AS order_date, CAST(SUM(l.cents) AS DOUBLE) / 100 AS revenue
FROM completed c JOIN lines l ON l.order_item_order_id = c.order_id
GROUP BY 1 ORDER BY 1
"""

_DEPARTMENT_OF_PRODUCT = """dept AS (
  SELECT p.product_id, d.department_name
  FROM products p
  JOIN categories c ON c.category_id = p.product_category_id
  JOIN departments d ON d.department_id = c.category_department_id)"""

DAILY_REVENUE_BY_DEPARTMENT_SQL = f"""
WITH {_COMPLETED}, {_DEPARTMENT_OF_PRODUCT}
SELECT substr(c.order_date, 1, 10) AS order_date, dept.department_name,
       CAST(SUM(l.cents) AS DOUBLE) / 100 AS revenue
FROM completed c JOIN lines l ON l.order_item_order_id = c.order_id
LEFT JOIN dept ON dept.product_id = l.order_item_product_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""

MONTHLY_REVENUE_BY_DEPARTMENT_SQL = f"""
WITH {_COMPLETED}, {_DEPARTMENT_OF_PRODUCT}
SELECT substr(c.order_date, 1, 7) AS order_month, dept.department_name,
       CAST(SUM(l.cents) AS DOUBLE) / 100 AS revenue
FROM completed c JOIN lines l ON l.order_item_order_id = c.order_id
LEFT JOIN dept ON dept.product_id = l.order_item_product_id
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH completed AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'COMPLETE'),
lines AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
                 CAST(ROUND(order_item_subtotal * 100) AS BIGINT) AS cents FROM order_lines),
per_product AS (
  SELECT l.order_item_product_id AS product_id, SUM(l.cents) AS cents
  FROM lines l JOIN completed c ON c.order_id = l.order_item_order_id
  GROUP BY 1 HAVING SUM(l.cents) IS NOT NULL),
top AS (SELECT * FROM per_product ORDER BY cents DESC, product_id LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.cents DESC, t.product_id) AS INTEGER) AS position,
       t.product_id, p.product_name, CAST(t.cents AS DOUBLE) / 100 AS revenue
FROM top t LEFT JOIN products p ON p.product_id = t.product_id
ORDER BY position
"""

REVENUE_JOB_METRICS_SQL = """
SELECT (SELECT COUNT(*) FROM shop_orders) AS orders_read,
       (SELECT COUNT(DISTINCT order_id) FROM shop_orders WHERE order_status = 'COMPLETE')
         AS orders_completed,
       (SELECT COUNT(DISTINCT order_id) FROM shop_orders WHERE order_status = 'COMPLETE')
         AS orders_projected,
       (SELECT COUNT(*) FROM order_lines) AS items_read,
       (SELECT COUNT(DISTINCT order_item_id) - COUNT(DISTINCT order_item_order_id)
          FROM order_lines) AS merges
"""
