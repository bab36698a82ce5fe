"""Dimension lookups over the retail snowflake
``departments 1-* categories 1-* products 1-* order_lines *-1 shop_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def category_departments(categories: DataFrame, departments: DataFrame) -> DataFrame:
    """``(category_id, department_name)`` for categories whose department exists."""
    return (categories.select("category_id", "category_department_id")
            .join(departments.select(F.col("department_id").alias("category_department_id"),
                                     "department_name"),
                  "category_department_id", "inner")
            .select("category_id", "department_name"))


def product_department_lookup(products: DataFrame, categories: DataFrame,
                              departments: DataFrame) -> DataFrame:
    """``(product_id, department_name)`` for every product; the name is null when the
    category or the department is missing.  The two small tables are joined first, so
    the product table is joined once, against a dimension of at most one row per
    category."""
    return (products.select("product_id", F.col("product_category_id").alias("category_id"))
            .join(category_departments(categories, departments), "category_id", "left")
            .select("product_id", "department_name"))


def product_departments(products: DataFrame, categories: DataFrame,
                        departments: DataFrame) -> DataFrame:
    """Distinct ``(product_id, department_name)`` of products whose category and
    department both exist; unresolved products drop out."""
    return (products.select("product_id", F.col("product_category_id").alias("category_id"))
            .join(category_departments(categories, departments), "category_id", "inner")
            .select("product_id", "department_name")
            .distinct())


def with_department(items: DataFrame, lookup: DataFrame, on_missing: str = "keep",
                    product_col: str = "order_item_product_id") -> DataFrame:
    """Add ``department_name`` to each item through a ``(product_id, department_name)``
    lookup; Spark broadcasts it when its size in bytes allows.

    ``on_missing`` decides what happens to an item without a department: ``keep`` it
    with a null name, ``drop`` it, or raise an ``error`` when such a row is produced.
    """
    if on_missing not in ("keep", "drop", "error"):
        raise ValueError(f"on_missing must be keep, drop or error, not {on_missing!r}")
    dim = lookup.withColumnRenamed("product_id", product_col)
    joined = items.join(dim, product_col, "left")
    if on_missing == "drop":
        joined = joined.where(F.col("department_name").isNotNull())
    elif on_missing == "error":
        joined = joined.withColumn(
            "department_name",
            F.when(F.col("department_name").isNull(),
                   F.raise_error(F.concat(F.lit("no department for product "),
                                          F.col(product_col).cast("string"))))
            .otherwise(F.col("department_name")))
    return joined
