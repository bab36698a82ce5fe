"""A manifest of a dataset: one digest for all records, and a short proof for each.

Records are the leaves of a tree for each group, eight nodes to a parent, and the groups'
top nodes are the leaves of one more tree, whose top stands for the whole dataset.  Whoever
knows that root can check a single record with nothing but its proof.

Each level is a table.  A node finds the others of its run of eight by lag and lead, masked
where the run ends; the run's first node hashes them all to the parent.  Proofs are then put
together from the root down, where a level is an eighth of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.positions import number_in_groups
from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

RUN = 8
BLOCK = RUN ** 3  # nodes that one window sorts; a run never lies in two blocks


def record_digest(*columns: Column) -> Column:
    """SHA-256 of values, each written as its length in UTF-8 bytes, a colon and the value;
    null is a dash, so it differs from every text."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
        for c in columns]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof in one text, from the record's neighbours up to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` them in their run, and its number."""
    slot = F.col("position") % RUN
    run_length = F.least(F.lit(RUN), F.col("width") - F.col("position") + slot)
    near = Window.partitionBy("tree", F.expr(f"position div {BLOCK}")).orderBy("position")
    before = [F.when(slot >= k, F.lag("digest", k).over(near)).otherwise("") for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < run_length, F.lead("digest", k).over(near)).otherwise("") for k in range(1, RUN)]
    return nodes.select("*", F.concat(*before).alias("before"), F.concat(*after).alias("after"),
                        F.expr(f"position div {RUN}").alias("parent"))


def _levels(spark: SparkSession, nodes: DataFrame, at: str) -> list[DataFrame]:
    """``nodes(tree, position, width, digest)`` and the levels above them.  ``width`` is how many
    nodes a tree has on the level; a tree ends where that is one."""
    found, widest = [nodes], nodes.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        first = _with_siblings(found[-1].where("width > 1")).where(F.col("position") % RUN == 0)
        found.append(materialize(spark, first.select(
            "tree", F.col("parent").alias("position"), F.expr(f"(width + {RUN - 1}) div {RUN}").alias("width"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest")), f"{at}/level_{len(found)}"))
        widest = -(-widest // RUN)
    return found


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of each tree's last node."""
    tops = [nodes.where("width = 1").select("tree", "digest") for nodes in levels]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with ``top``, its tree's last node, and ``root`` and ``proof``, which go on
    from those that ``tops(tree, root, proof)`` has for that node."""
    above = None
    for nodes in reversed(levels):
        found = (nodes.where("width = 1").join(tops, "tree")
                 .select(*nodes.columns, F.col("digest").alias("top"), "root", "proof"))
        if above is not None:
            parents = above.select("tree", F.col("position").alias("parent"), "top", "root", F.col("proof").alias("further"))
            step = F.array(F.struct("before", "after"))
            found = found.unionByName(
                _with_siblings(nodes.where("width > 1")).join(parents, ["tree", "parent"])
                .select(*nodes.columns, "top", "root", F.concat(step, "further").alias("proof")))
        above = found
    return above


def prove(records: DataFrame, group_col: str = "lang", id_col: str = "doc_id", digest_col: str = "leaf") -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``: the top of their group's tree, that of all
    groups, and for each level the digests before and after the record's own node.

    Leaves stand in the order of their ids, groups in the order of their bytes, null first.
    Records that share an id are ordered by digest; equal ones are leaves of their own.  A
    group with one record has that record's digest as its top.  An empty table gives an
    empty result.  ``records`` is written once: leave out columns that the manifest need not
    carry, above all the texts.
    """
    spark = records.sparkSession
    at = new_run_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = materialize(spark, records.select(F.struct("*").alias("record"), tree.alias("tree"),
                                               F.col(id_col).alias("id"), F.col(digest_col).alias("digest")), f"{at}/leaves")
    numbered = number_in_groups(leaves, "tree", [F.col("id").asc_nulls_first(), F.col("digest")], f"{at}/in_order")
    levels = _levels(spark, numbered.withColumnRenamed("group_rows", "width"), f"{at}/groups")
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = number_in_groups(subroots, "tree", [F.col("name")], f"{at}/groups_in_order")
    upper = _levels(spark, groups.withColumnRenamed("group_rows", "width"), f"{at}/all")
    none = F.array().cast("array<struct<before:string,after:string>>")
    proven = _with_proofs(upper, _tops(upper).select("tree", F.col("digest").alias("root"), none.alias("proof")))
    proven = materialize(spark, proven.select(F.col("name").alias("tree"), "root", "proof"), f"{at}/group_proofs")
    return _with_proofs(levels, proven).select("record.*", F.col("top").alias("subroot"), "root", "proof")
