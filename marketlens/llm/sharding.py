"""Dealing documents to shards by a lookup table that all shards fill in turn.

Every shard has its own order of preference over the table's slots, a permutation made
from two hashes of its name.  Shards take turns, each claiming the first slot on its list
that is still free, until the table is full.  All get the same share to within one slot,
and when a shard is added or removed few other slots change hands.  The slot of a
document is a hash of its id, so placing it takes one look at the broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537  # a prime, so that every skip visits all slots


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The shard, by its position in ``shards``, of each slot.  ``slots`` must be a prime and
    at least the number of shards; names must differ."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, and at least one slot each")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is no prime")
    lists = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        lists.append((int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1))
    table, wanted, left = [-1] * slots, [0] * len(shards), slots
    while left:
        for shard, (first, skip) in enumerate(lists):
            slot = (first + wanted[shard] * skip) % slots
            while table[slot] >= 0:
                wanted[shard] += 1
                slot = (first + wanted[shard] * skip) % slots
            table[slot] = shard
            wanted[shard] += 1
            left -= 1
            if not left:
                break
    return table


def assign_shards(docs: DataFrame, shards: list[str], id_col: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """``(doc_id, slot, shard)`` of every row.  The broadcast table has ``slots`` rows,
    whatever the data.  Rows without an id share a slot; repeated ids go together."""
    spark = docs.sparkSession
    table = spark.createDataFrame([(s, shards[k]) for s, k in enumerate(fill_table(shards, slots))],
                                  "slot int, shard string")
    placed = docs.select(F.col(id_col).alias("doc_id"),
                         F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], id_col: str = "doc_id",
                 slots: int = TABLE_SLOTS) -> None:
    """Write whole documents to one folder for each shard, ``<path>/shard=<name>``.  Slots are
    dealt to tasks one by one, so a large shard is written by many tasks."""
    spark = docs.sparkSession
    table = spark.createDataFrame([(s, shards[k]) for s, k in enumerate(fill_table(shards, slots))],
                                  "slot int, shard string")
    placed = docs.select(F.struct("*").alias("document"),
                         F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("slot"))
    (placed.join(F.broadcast(table), "slot").repartition("slot").select("document", "shard")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
