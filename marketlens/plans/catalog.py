"""Product catalogue jobs: priced products, price rankings per category and overall,
and category sizes.  Every ranking starts from the priced products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import filters, ranking
from marketlens.session import new_run_dir
from marketlens.sources.tables import read_table


def _priced(spark, data_dir):
    return filters.priced(read_table(spark, data_dir, "products"))


def priced_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products carrying a price (0 included), with id, category, name and price."""
    return _priced(spark, data_dir).select("product_id", "product_category_id", "product_name",
                                           "product_price")


def top_priced_products_per_category_job(spark: SparkSession, data_dir: str,
                                         n: int = 5) -> DataFrame:
    """At most ``n`` highest-priced products per category id, ties cut by product id."""
    return ranking.top_n_per_group(
        _priced(spark, data_dir).select("product_category_id", "product_id", "product_price"),
        "product_category_id", [F.col("product_price").desc(), F.col("product_id")], n)


def top_price_levels_per_category_job(spark: SparkSession, data_dir: str,
                                      n: int = 5) -> DataFrame:
    """Every product at one of its category's ``n`` highest distinct prices, ties kept."""
    return ranking.top_levels_per_group(
        _priced(spark, data_dir).select("product_category_id", "product_id", "product_price"),
        "product_category_id", F.col("product_price"), n)


def products_by_category_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All priced products numbered in the order category ascending, price descending,
    product id ascending, returned in that order."""
    order = [F.col("product_category_id"), F.col("product_price").desc(), F.col("product_id")]
    numbered = ranking.with_global_position(
        spark,
        _priced(spark, data_dir).select("product_category_id", "product_id", "product_price"),
        order, new_run_dir(spark, "products_by_category_price"))
    return (numbered.select("position", "product_category_id", "product_id", "product_price")
            .orderBy("position"))


def top_priced_products_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-priced products of the catalogue, ties cut by product id."""
    top = ranking.top_k(
        _priced(spark, data_dir).select("product_id", "product_name", "product_price"),
        [F.col("product_price").desc(), F.col("product_id")], k)
    return top.select("position", "product_id", "product_name", "product_price").orderBy("position")


def category_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of priced products per category id as stored."""
    return (_priced(spark, data_dir).groupBy("product_category_id")
            .agg(F.count("*").alias("product_count")))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

PRICED_PRODUCTS_SQL = """SELECT product_id, product_category_id, product_name, product_price
FROM products WHERE product_price IS NOT NULL"""

TOP_PRICED_PRODUCTS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT product_category_id, product_id, product_price,
         CAST(ROW_NUMBER() OVER (PARTITION BY product_category_id
              ORDER BY product_price DESC, product_id) AS INTEGER) AS position
  FROM products WHERE product_price IS NOT NULL)
WHERE position <= 5"""

TOP_PRICE_LEVELS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT product_category_id, product_id, product_price,
         CAST(DENSE_RANK() OVER (PARTITION BY product_category_id
              ORDER BY product_price DESC) AS INTEGER) AS price_rank
  FROM products WHERE product_price IS NOT NULL)
WHERE price_rank <= 5"""

PRODUCTS_BY_CATEGORY_PRICE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY product_category_id, product_price DESC, product_id)
         AS position,
       product_category_id, product_id, product_price
FROM products WHERE product_price IS NOT NULL ORDER BY position"""

TOP_PRICED_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_price DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, product_price
FROM products WHERE product_price IS NOT NULL
ORDER BY product_price DESC, product_id LIMIT 10"""

CATEGORY_SIZES_SQL = """SELECT product_category_id, COUNT(*) AS product_count
FROM products WHERE product_price IS NOT NULL GROUP BY 1"""
