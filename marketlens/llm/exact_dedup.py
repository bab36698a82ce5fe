"""Exact deduplication of texts by two passes over a Bloom filter.

The first pass counts how many rows hit each slot of the filter and keeps, as bitmaps,
the slots that were hit more than once.  The second pass tests every row against them:
a row with a slot of its own has a text of its own and passes straight through; only
the others are grouped by their text's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 28  # 32 MB, the most that is ever broadcast
BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap functions


def filter_bits(rows: int) -> int:
    """Slots for ``rows`` rows: a power of two within the size that may be broadcast.
    Beyond that size more rows are grouped than need be; results stay the same."""
    return min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (BITS_PER_ROW * max(rows, 1) - 1).bit_length()))


def _slots(text_hash: Column, bits: int) -> list[Column]:
    return [text_hash.bitwiseAND(F.lit(bits - 1)),
            F.shiftrightunsigned(text_hash, 32).bitwiseAND(F.lit(bits - 1))]


def repeated_slots(hashes: DataFrame, bits: int) -> DataFrame:
    """First pass over ``hashes(text_hash)``: ``(bucket, bitmap)`` of the slots that more
    than one row hits.  Counts are summed per task first, so a text that fills a third
    of the rows costs one row a task."""
    slot = F.explode(F.array_distinct(F.array(*_slots(F.col("text_hash"), bits)))).alias("slot")
    return (hashes.select(slot).groupBy("slot").count().where("count > 1")
            .groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("bucket"))
            .agg(F.expr(f"bitmap_construct_agg(slot % {BITMAP_BITS})").alias("bitmap")))


def flag_possible_repeats(rows: DataFrame, repeated: DataFrame, bits: int) -> DataFrame:
    """Second pass: ``rows`` with ``may_repeat``, false only where the text occurs once.
    ``rows`` must hold ``text_hash`` and none of the names used here."""
    for i, slot in enumerate(_slots(F.col("text_hash"), bits)):
        found = repeated.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bitmap").alias(f"bitmap_{i}"))
        rows = (rows.withColumn(f"slot_{i}", slot)
                .withColumn(f"bucket_{i}", F.expr(f"slot_{i} div {BITMAP_BITS}"))
                .join(F.broadcast(found), f"bucket_{i}", "left")
                .withColumn(f"hit_{i}", F.expr(
                    f"coalesce(shiftright(cast(conv(hex(substring(bitmap_{i}, cast(slot_{i} % {BITMAP_BITS} div 8 as int)"
                    f" + 1, 1)), 16, 10) as int), cast(slot_{i} % 8 as int)) & 1, 0) = 1"))
                .drop(f"slot_{i}", f"bucket_{i}", f"bitmap_{i}"))
    return rows.withColumn("may_repeat", F.col("hit_0") & F.col("hit_1")).drop("hit_0", "hit_1")


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _fingerprints(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, int]:
    """``(doc_id, text_sha256, text_hash)`` of every row, the repeated slots, and the
    filter's size.  The narrow rows are written once, so texts are hashed once."""
    spark = docs.sparkSession
    at = new_run_dir(spark, "exact_dedup")
    rows = materialize(spark, docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(_text(text_col), 256).alias("text_sha256"),
        F.xxhash64(_text(text_col)).alias("text_hash")), f"{at}/fingerprints")
    bits = filter_bits(rows.count())
    return rows, materialize(spark, repeated_slots(rows, bits), f"{at}/repeated_slots"), bits


def _groups(possible: DataFrame) -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` of texts that do occur more than once,
    written out so that the join that follows can split a large group's rows."""
    spark = possible.sparkSession
    return materialize(spark, possible.groupBy("text_sha256")
                       .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                       .where("group_size > 1"), f"{new_run_dir(spark, 'exact_dedup')}/groups")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays.  A null text equals an empty one.
    A row without an id is kept only if no copy of its text has one.  Rows that repeat
    both id and text count separately in ``group_size`` and carry the same decision.
    An empty table gives an empty result.
    """
    rows, repeated, bits = _fingerprints(docs, id_col, text_col)
    flagged = flag_possible_repeats(rows, repeated, bits).drop("text_hash")
    possible = flagged.where("may_repeat").drop("may_repeat")
    alone = flagged.where("not may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    grouped = possible.join(_groups(possible), "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged.

    The same row stays as in :func:`mark_exact_copies`; of rows that repeat both id and
    text one stays.  Documents whose text occurs once are not shuffled.
    """
    rows, repeated, bits = _fingerprints(docs, id_col, text_col)
    groups = _groups(flag_possible_repeats(rows, repeated, bits).where("may_repeat"))
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), _text(text_col).alias("text"),
                        F.xxhash64(_text(text_col)).alias("text_hash"))
    flagged = flag_possible_repeats(whole, repeated, bits).drop("text_hash")
    possible = (flagged.where("may_repeat")
                .select("row", "doc_id", F.sha2("text", 256).alias("text_sha256")))
    kept = (possible.join(groups, "text_sha256", "left")
            .where(F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    return (flagged.where("not may_repeat").select("row.*")
            .unionByName(kept.dropDuplicates(["doc_id", "text_sha256"]).select("row.*")))
