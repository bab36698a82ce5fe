"""How rows spread over partitions: a skew report for inputs and intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_row_counts(df: DataFrame) -> DataFrame:
    """``(partition, rows)`` for every non-empty partition of ``df`` as it is laid out.

    Computed as a grouped count on the partition index, so each task contributes one
    partial row; empty partitions do not appear.
    """
    return (df.select(F.spark_partition_id().alias("partition"))
            .groupBy("partition").agg(F.count("*").alias("rows")))


def key_share(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value with each key's share of all rows, largest first: finds the
    hot keys that call for salting or a broadcast."""
    counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.withColumn("share", F.col("rows") / F.lit(total)).orderBy(F.col("rows").desc())
