"""Broken links and wrong amounts across the retail tables, found before revenue jobs rely
on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import money
from marketlens.operators import dedup
from marketlens.session import new_run_dir, small_task_session
from marketlens.sources import files, sinks
from marketlens.sources.tables import retail

# Each check and the table whose rows it looks at.
CHECKS = [
    ("line_without_order", "order_lines"),
    ("line_without_product", "order_lines"),
    ("line_amount_missing", "order_lines"),
    ("line_amount_wrong", "order_lines"),
    ("order_without_lines", "shop_orders"),
    ("order_without_date", "shop_orders"),
    ("product_without_category", "products"),
    ("product_without_price", "products"),
    ("category_without_department", "categories"),
]


def _with_link(rows: DataFrame, key: str, linked: DataFrame, linked_key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``key`` exists in ``linked``.  A left join keeps a hot
    key's rows on the side that Spark can split."""
    ids = linked.select(F.col(linked_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return rows.join(ids, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _failures(rows: DataFrame, row_id: str, checks: dict[str, Column]) -> DataFrame:
    """``(check_name, row_id)`` for every check that a row fails."""
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return rows.select(F.explode(failed).alias("check_name"), F.col(row_id).cast("long").alias("row_id"))


def failing_rows(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                 departments: DataFrame) -> DataFrame:
    """``(check_name, row_id)`` for every distinct row and check that it fails.

    A line's amount is wrong if its subtotal, sign aside, is not quantity times price in
    whole cents; negative subtotals are returns.
    """
    missing = F.col("order_item_quantity").isNull() | F.col("order_item_subtotal").isNull()
    wrong = F.abs(money.to_cents("order_item_subtotal")) != (F.col("order_item_quantity")
                                                             * money.to_cents("order_item_price"))
    # The joins carry what a row's own columns say about it, not the columns.
    judged_lines = dedup.distinct_lines(lines).select(
        "order_item_id", "order_item_order_id", "order_item_product_id", missing.alias("missing"), wrong.alias("wrong"))
    judged_orders = dedup.distinct_orders(orders).select("order_id", F.col("order_date").isNull().alias("undated"))
    judged_lines = _with_link(judged_lines, "order_item_order_id", orders, "order_id", "has_order")
    judged_lines = _with_link(judged_lines, "order_item_product_id", products, "product_id", "has_product")
    judged_orders = _with_link(judged_orders, "order_id", lines, "order_item_order_id", "has_lines")
    products = _with_link(products.distinct(), "product_category_id", categories, "category_id", "has_category")
    categories = _with_link(categories.distinct(), "category_department_id", departments, "department_id",
                            "has_department")
    return (_failures(judged_lines, "order_item_id", {
        "line_without_order": ~F.col("has_order"), "line_without_product": ~F.col("has_product"),
        "line_amount_missing": F.col("missing"), "line_amount_wrong": F.col("wrong")})
        .unionByName(_failures(judged_orders, "order_id", {
            "order_without_lines": ~F.col("has_lines"), "order_without_date": F.col("undated")}))
        .unionByName(_failures(products, "product_id", {
            "product_without_category": ~F.col("has_category"), "product_without_price": F.col("product_price").isNull()}))
        .unionByName(_failures(categories, "category_id", {"category_without_department": ~F.col("has_department")})))


def retail_consistency_audit_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``(check_name, rows_checked, rows_failed)``, a row for every check even if nothing
    fails.  The failing rows' ids go to a table below ``<output>/failures``."""
    largest = max(table.count() for table in retail(spark, data_dir, "shop_orders", "order_lines", "products"))
    orders, lines, products, categories, departments = retail(
        small_task_session(spark, largest), data_dir,
        "shop_orders", "order_lines", "products", "categories", "departments")
    out = output_dir or new_run_dir(spark, "retail_consistency_audit")
    failures = sinks.materialize(spark, failing_rows(orders, lines, products, categories, departments),
                                 sinks.run_path(out, "failures"))
    ids = {"order_lines": lines.select("order_item_id"), "shop_orders": orders.select("order_id"),
           "products": products.select("product_id"), "categories": categories.select("category_id")}
    # Rows with equal ids are copies, so counting rows reads one column of each table.
    checks = files.table_from_values(
        spark, [(name, checked[table]) for checked in [{t: d.distinct().count() for t, d in ids.items()}]
                for name, table in CHECKS], "check_name string, rows_checked long")
    failed = failures.groupBy("check_name").agg(F.count("*").alias("rows_failed"))
    return checks.join(failed, "check_name", "left").select(
        "check_name", "rows_checked", F.coalesce("rows_failed", F.lit(0)).cast("long").alias("rows_failed"))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

RETAIL_CONSISTENCY_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT DISTINCT * FROM products), c AS (SELECT DISTINCT * FROM categories)
SELECT 'line_without_order' AS check_name, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (NOT EXISTS (FROM o WHERE order_id = order_item_order_id)) AS rows_failed FROM l
UNION ALL SELECT 'line_without_product', COUNT(*),
       COUNT(*) FILTER (NOT EXISTS (FROM p WHERE product_id = order_item_product_id)) FROM l
UNION ALL SELECT 'line_amount_missing', COUNT(*),
       COUNT(*) FILTER (order_item_quantity IS NULL OR order_item_subtotal IS NULL) FROM l
UNION ALL SELECT 'line_amount_wrong', COUNT(*),
       COUNT(*) FILTER (ROUND(ABS(order_item_subtotal) * 100) <> order_item_quantity * ROUND(order_item_price * 100)) FROM l
UNION ALL SELECT 'order_without_lines', COUNT(*),
       COUNT(*) FILTER (NOT EXISTS (FROM l WHERE order_item_order_id = order_id)) FROM o
UNION ALL SELECT 'order_without_date', COUNT(*), COUNT(*) FILTER (order_date IS NULL) FROM o
UNION ALL SELECT 'product_without_category', COUNT(*),
       COUNT(*) FILTER (NOT EXISTS (FROM c WHERE category_id = product_category_id)) FROM p
UNION ALL SELECT 'product_without_price', COUNT(*), COUNT(*) FILTER (product_price IS NULL) FROM p
UNION ALL SELECT 'category_without_department', COUNT(*),
       COUNT(*) FILTER (NOT EXISTS (FROM departments WHERE department_id = category_department_id)) FROM c"""
