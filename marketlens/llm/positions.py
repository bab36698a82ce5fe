"""Numbering the rows of each group in order, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.sinks import materialize


def number_in_groups(rows: DataFrame, group: str, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within their ``group`` in ``order``, and
    ``group_rows``, the group's size.

    Rows are sorted over all tasks and written to ``path`` with their place there.  A group
    begins where its first row stands, and of a group that runs on over several tasks the rows
    in earlier ones are added, so no task holds a whole group.  Null is a group of its own.
    ``rows`` must have none of the names used here.
    """
    by = [F.col(group).asc_nulls_first(), *order]
    placed = materialize(rows.sparkSession, rows.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("part", F.spark_partition_id())
                         .withColumn("place", F.monotonically_increasing_id()), path)
    parts = placed.groupBy(F.col(group).alias("of_group"), F.col("part").alias("of_part")).agg(
        F.min("place").alias("begins"), F.count("*").alias("part_rows"))
    whole = Window.partitionBy("of_group")
    earlier = F.sum("part_rows").over(whole.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("of_group", "of_part", (F.col("begins") - F.coalesce(earlier, F.lit(0))).alias("start"),
                          F.sum("part_rows").over(whole).alias("group_rows"))
    found = placed.join(starts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part")))
    return found.select(*rows.columns, (F.col("place") - F.col("start")).alias("position"), "group_rows")
