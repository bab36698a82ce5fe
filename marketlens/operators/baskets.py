"""Which items occur together in baskets, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_run_dir
from marketlens.sources import sinks


BLOCK_ITEMS = 1_000


def item_pairs(baskets: DataFrame, basket: str, item: str, least: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item_a, item_b, together, baskets_a, baskets_b)`` for every pair of items,
    ``item_a < item_b``, that at least ``least`` baskets hold.

    ``baskets`` has one row per basket and different item.  An item in fewer than
    ``least`` baskets can be in no such pair, so its rows are dropped before baskets are
    joined with themselves; the work grows with the squared number of common items in
    a basket, not in the table.  Pairs are counted in each task before they are shuffled.
    A basket with more than ``block_items`` items is cut into blocks of about that size, and
    any two blocks are paired on their own, so that many tasks share its pairs.

    The common items and the large baskets are written out first.  Spark then knows how many
    there are, and shuffles all baskets to find them only if they are too many to broadcast.
    """
    spark = baskets.sparkSession
    run = new_run_dir(spark, "item_pairs")
    common = sinks.materialize(spark, baskets.groupBy(item).agg(F.count("*").alias("_baskets"))
                               .where(F.col("_baskets") >= least), f"{run}/common")
    large = sinks.materialize(spark, baskets.groupBy(basket).agg(F.ceil(F.count("*") / block_items).alias("_blocks"))
                              .where(F.col("_blocks") > 1), f"{run}/large")
    whole = baskets.join(large, basket, "left_anti").join(common, item, "left_semi").select(basket, item)
    cut = baskets.join(large, basket).join(common, item, "left_semi").select(
        basket, item, F.pmod(F.xxhash64(item), "_blocks").alias("_own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other"))
    other_way = cut.select(basket, item, F.col("_own").alias("_other"), F.col("_other").alias("_own"))
    pairs = (_pairs(whole, whole, item, [basket]).unionByName(_pairs(cut, other_way, item, [basket, "_own", "_other"]))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("together")).where(F.col("together") >= least))
    for side in "ab":
        pairs = pairs.join(common.select(F.col(item).alias(f"item_{side}"), F.col("_baskets").alias(f"baskets_{side}")),
                           f"item_{side}")
    return pairs.select("item_a", "item_b", "together", "baskets_a", "baskets_b")


def _pairs(first: DataFrame, second: DataFrame, item: str, on: list[str]) -> DataFrame:
    return (first.withColumnRenamed(item, "item_a").join(second.withColumnRenamed(item, "item_b"), on)
            .where("item_a < item_b").select("item_a", "item_b"))


def lift(together: str, baskets_a: str, baskets_b: str, total: F.Column | int) -> F.Column:
    """How much more often a pair occurs than if its items were bought independently."""
    return F.col(together).cast("double") * total / (F.col(baskets_a).cast("double") * F.col(baskets_b))
