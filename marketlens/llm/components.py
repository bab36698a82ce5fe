"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where ``component`` is the
    smallest node that can be reached.

    Each round a node takes the smallest label among its neighbours and then the label of
    that label, so paths shorten by half.  Labels are written out after each round: that
    cuts the lineage, and joins of two written tables let Spark split a node that a large
    share of the links touch.  Only the number of changed labels reaches the driver.
    """
    spark = links.sparkSession
    at = new_run_dir(spark, "components")
    both = materialize(spark, links.select("a", "b").where("a != b")
                       .unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")).where("a != b"))
                       .distinct(), f"{at}/links")
    labels = materialize(spark, both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("label")), f"{at}/labels_0")
    rounds = 0
    while True:
        rounds += 1
        near = (both.join(labels.withColumnRenamed("node", "a"), "a")
                .select(F.col("b").alias("node"), "label")
                .unionByName(labels.select("node", "label"))
                .groupBy("node").agg(F.min("label").alias("near")))
        near = materialize(spark, near, f"{at}/near_{rounds}")
        further = near.select(F.col("node").alias("near"), F.col("near").alias("label"))
        moved = materialize(spark, near.join(further, "near").select("node", "label"), f"{at}/labels_{rounds}")
        same = moved.join(labels, ["node", "label"], "left_anti").isEmpty()
        labels = moved
        if same:
            return labels.select("node", F.col("label").alias("component"))
