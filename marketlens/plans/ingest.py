"""Loading raw retail inputs into typed tables with exact money.

Each loader drops repeated rows, writes the rows it cannot accept to a quarantine
table next to the output, and writes the typed table.  Outputs are never replaced
unless ``replace`` is set.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import dates, money
from marketlens.operators import dedup
from marketlens.session import new_run_dir
from marketlens.sources import sinks
from marketlens.sources.tables import read_table


def typed_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(valid, invalid, shared)``: valid orders typed, rows whose date cannot be read,
    and the deduplicated frame both come from."""
    d = dedup.distinct_orders(orders).withColumn("order_ts", dates.order_timestamp("order_date"))
    valid = d.where(F.col("order_ts").isNotNull()).select(
        "order_id", "order_ts", F.to_date("order_ts").alias("order_day"),
        "order_customer_id", "order_status")
    invalid = d.where(F.col("order_ts").isNull()).drop("order_ts")
    return valid, invalid, d


def typed_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(valid, invalid, shared)``: lines with quantity and subtotal, money as
    decimal(18,2); lines missing either; the deduplicated frame both come from."""
    d = lines.distinct()
    ok = F.col("order_item_quantity").isNotNull() & F.col("order_item_subtotal").isNotNull()
    valid = d.where(ok).select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
        money.to_decimal_cents("order_item_subtotal").alias("order_item_subtotal"),
        money.to_decimal_cents("order_item_price").alias("order_item_price"))
    return valid, d.where(~ok), d


def typed_products(products: DataFrame) -> DataFrame:
    """Products as stored, the price as decimal(18,2) (null kept)."""
    return products.select(
        F.col("product_id").cast("long"), F.col("product_category_id").cast("int"),
        "product_name", "product_description",
        money.to_decimal_cents("product_price").alias("product_price"), "product_image")


def _run(spark, valid, invalid, job, output_dir, replace, shared=None):
    """Write the quarantine and the table.  ``shared`` is the frame both are filtered
    from; it is kept (memory, then local disk) for the two writes so the input is
    scanned and deduplicated once, and released afterwards."""
    out = output_dir or new_run_dir(spark, job)
    if shared is not None:
        shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if invalid is not None:
            sinks.write_table(invalid, f"{out}/quarantine", replace)
        sinks.write_table(valid, f"{out}/table", replace)
    finally:
        if shared is not None:
            shared.unpersist()
    return spark.read.parquet(f"{out}/table")


def ingest_orders_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      replace: bool = False) -> DataFrame:
    valid, invalid, shared = typed_orders(read_table(spark, data_dir, "shop_orders"))
    return _run(spark, valid, invalid, "ingest_orders", output_dir, replace, shared)


def ingest_order_lines_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           replace: bool = False) -> DataFrame:
    valid, invalid, shared = typed_order_lines(read_table(spark, data_dir, "order_lines"))
    return _run(spark, valid, invalid, "ingest_order_lines", output_dir, replace, shared)


def ingest_products_from_lines(spark: SparkSession, path: str, output_dir: str,
                               sep: str = "\\|", null: str | None = None,
                               replace: bool = False) -> DataFrame:
    """Load products from delimited text lines (fields in table order); fields past the
    sixth are ignored.  ``sep`` is a Java regular expression; the default is a pipe,
    since product names may hold commas.  A field that equals ``null`` is null."""
    from marketlens.sources import files, schemas
    raw = files.read_ragged(spark, path, schemas.PRODUCTS, sep=sep, null=null)
    return _run(spark, typed_products(raw), None, "ingest_products", output_dir, replace)


def ingest_products_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        replace: bool = False) -> DataFrame:
    valid = typed_products(read_table(spark, data_dir, "products"))
    return _run(spark, valid, None, "ingest_products", output_dir, replace)


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

INGEST_ORDERS_SQL = r"""
SELECT DISTINCT order_id, CAST(order_date AS TIMESTAMP) AS order_ts,
       CAST(CAST(order_date AS TIMESTAMP) AS DATE) AS order_day, order_customer_id, order_status
FROM shop_orders
WHERE regexp_matches(order_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')"""

INGEST_ORDER_LINES_SQL = """
SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       CAST(ROUND(order_item_subtotal, 2) AS DECIMAL(18,2)) AS order_item_subtotal,
       CAST(ROUND(order_item_price, 2) AS DECIMAL(18,2)) AS order_item_price
FROM order_lines
WHERE order_item_quantity IS NOT NULL AND order_item_subtotal IS NOT NULL"""

INGEST_PRODUCTS_SQL = """
SELECT product_id, product_category_id, product_name, product_description,
       CAST(ROUND(product_price, 2) AS DECIMAL(18,2)) AS product_price, product_image
FROM products"""
