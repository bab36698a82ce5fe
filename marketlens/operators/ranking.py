"""Ranking: per-group top-n, dense price levels, global top-k and global positions.

Per-group limits use ``row_number``/``dense_rank`` filtered by a constant, which Spark
plans as ``WindowGroupLimit``: each task keeps only its top rows per group before
the shuffle, so a huge group costs a partial sort, not a shuffle of the whole group.
A global top-k is ``orderBy().limit()``, planned as a per-task top-k merged once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources import sinks


def top_n_per_group(df: DataFrame, group: str | list[str], order: Sequence[Column], n: int,
                    position: str = "position") -> DataFrame:
    """At most ``n`` rows per group, by ``order`` (which must end in a unique key)."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= n))


def top_levels_per_group(df: DataFrame, group: str, value: Column, n: int,
                         rank: str = "price_rank") -> DataFrame:
    """Every row whose ``value`` is among its group's ``n`` highest distinct values."""
    w = Window.partitionBy(group).orderBy(value.desc())
    return (df.withColumn(rank, F.dense_rank().over(w).cast("int"))
            .where(F.col(rank) <= n))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with 1-based positions; ``order`` must be total."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered_rows(spark: SparkSession, df: DataFrame, order: Sequence[Column], work_path: str,
                  position: str = "position") -> tuple[DataFrame, int]:
    """Rows of ``df`` numbered 1..N in the total order ``order``, and N.

    The rows are range-partitioned and sorted by ``order``; each task tags rows with
    its partition index and local offset, and the tagged rows are written once so the
    numbering cannot shift on a re-run.  The per-partition row counts (one row per
    partition, so bounded by the partition count, not the data) give each partition's
    starting offset, joined back by broadcast.
    """
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    table = sinks.materialize(spark, tagged, work_path)
    counts = sorted((r["_part"], r["_n"]) for r in
                    table.groupBy("_part").agg(F.count("*").alias("_n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset long")
    numbered = (table.join(F.broadcast(offsets_df), "_part")
                .withColumn(position, F.col("_offset") + F.col("_local") + 1)
                .drop("_part", "_local", "_offset"))
    return numbered, total


def with_global_position(spark: SparkSession, df: DataFrame, order: Sequence[Column],
                         work_path: str, position: str = "position") -> DataFrame:
    """Number every row 1..N in the total order ``order`` without a single-task window
    (see ``numbered_rows``)."""
    return numbered_rows(spark, df, order, work_path, position)[0]


def with_group_position(spark: SparkSession, df: DataFrame, group: str, order: Sequence[Column],
                        work_path: str, position: str = "position") -> DataFrame:
    """Number the rows of each group 1..n in ``order`` (which must be total within a
    group), without ever needing a whole group in one task.

    Rows are range-partitioned by ``(group, order)`` and written once.  A group's rows in
    one partition are numbered there; the rows that it has in earlier partitions are
    added.  Only a group that runs over a partition's edge has any, so that table has
    at most one row per partition.
    """
    tagged = (df.repartitionByRange(F.col(group).asc_nulls_first(), *order)
              .withColumn("_part", F.spark_partition_id()))
    table = sinks.materialize(spark, tagged, work_path)
    sizes = table.groupBy("_part", F.struct(group).alias("_group")).agg(F.count("*").alias("_rows"))
    over_edge = sizes.groupBy("_group").agg(
        F.array_sort(F.collect_list(F.struct("_part", "_rows"))).alias("_parts")).where(F.size("_parts") > 1)
    earlier = over_edge.select("_group", F.explode(F.transform("_parts", lambda p: F.struct(
        p["_part"].alias("_part"),
        F.aggregate(F.filter("_parts", lambda q: q["_part"] < p["_part"]), F.lit(0).cast("long"),
                    lambda total, q: total + q["_rows"]).alias("_before")))).alias("_e"))
    earlier = earlier.select(F.col("_group")[group].alias("_of"), "_e._part", "_e._before")
    local = F.row_number().over(Window.partitionBy("_part", group).orderBy(*order))
    numbered = table.withColumn("_local", local).alias("t").join(
        F.broadcast(earlier.alias("e")),
        (F.col("t._part") == F.col("e._part")) & F.col(f"t.{group}").eqNullSafe(F.col("e._of")), "left")
    return numbered.select(*[F.col(f"t.{c}") for c in df.columns],
                           (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("int").alias(position))
