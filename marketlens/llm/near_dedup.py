"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into bytes.  Two that differ in at most ``radius`` bits agree in all
but ``radius`` bytes, so each fingerprint is listed once for every choice of bytes to
leave out, and only fingerprints with the same remaining bytes are compared.  With two
bytes left out a list holds at most 65,536 different fingerprints, whatever the data.

Lists are compared bit-sliced: bit plane ``k`` holds bit ``k`` of many fingerprints side
by side.  XOR of a plane with itself moved by ``d`` places gives, for 64 pairs at once,
whether they differ in that bit; carry-save counters add these up, and a block stops
being compared once every pair in it has passed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.texts import ids_and_texts, pieces
from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

SEED = 42
BYTES = 8
ONE_PER_BYTE = np.uint64(0x0101010101010101)
BLOCK_WORDS = 512  # 32,768 pairs


def simhashes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of each UTF-8 text.  A bit is set if it is set in over half
    of the hashes of the text's shingles, repeats included."""
    import xxhash
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
        if words:
            if len(words) < shingle_words:
                words = [b" ".join(words)]
                shingles = zip(words)
            else:
                shingles = zip(*(words[k:] for k in range(shingle_words)))
            before = len(hashes)
            hashes.extend([digest(b" ".join(s), SEED) for s in shingles])
            counts[i] = len(hashes) - before
    out = np.zeros(len(texts), dtype=np.uint64)
    if not hashes:
        return out
    h = np.array(hashes, dtype=np.uint64)
    full = np.flatnonzero(counts)
    begins = np.cumsum(counts[full]) - counts[full]
    # Eight one-byte counters share a word, so a run may hold at most 255 shingles.
    runs = -(-counts[full] // 255)
    first_run = np.cumsum(runs) - runs
    run_begins = np.repeat(begins - first_run * 255, runs) + np.arange(runs.sum()) * 255
    ones = np.empty((len(run_begins), 8, 8), dtype=np.int64)
    for k in range(8):
        sums = np.add.reduceat((h >> np.uint64(k)) & ONE_PER_BYTE, run_begins)
        ones[:, :, k] = sums.view(np.uint8).reshape(-1, 8)
    ones = np.add.reduceat(ones, first_run, axis=0)
    bits = ones * 2 > counts[full][:, None, None]
    out[full] = np.packbits(bits, axis=2, bitorder="little").reshape(-1, 8).copy().view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long.  A text
    of fewer words than a shingle is one shingle; one without words has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = simhashes(piece.column("text").to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = ids_and_texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _planes(values: np.ndarray) -> np.ndarray:
    """64 bit planes of ``values``, each packed into words, with a spare word at the end."""
    n = -(-len(values) // 64) * 64
    padded = np.zeros(n, dtype=np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((64, n // 64 + 1), dtype=np.uint64)
    planes[:, :-1] = np.packbits(bits.T, axis=1, bitorder="little").copy().view(np.uint64).reshape(64, -1)
    return planes


def _moved(plane: np.ndarray, start: int, stop: int, distance: int) -> np.ndarray:
    """Words ``start`` to ``stop`` of ``plane`` as if every bit stood ``distance`` places
    earlier; bits from beyond the end are zero."""
    words, bits = divmod(distance, 64)
    low = np.zeros(stop - start, dtype=np.uint64)
    part = plane[start + words:stop + words]
    low[:len(part)] = part
    if bits:
        high = np.zeros(stop - start, dtype=np.uint64)
        part = plane[start + words + 1:stop + words + 1]
        high[:len(part)] = part
        low = (low >> np.uint64(bits)) | (high << np.uint64(64 - bits))
    return low


def pairs_within(planes: np.ndarray, reach: int, distance: int, radius: int) -> np.ndarray:
    """Positions ``i < reach`` whose value differs from that at ``i + distance`` in at most
    ``radius`` bits."""
    found = []
    counters = (radius + 1).bit_length()
    words = -(-reach // 64)
    differing = [k for k in range(64) if planes[k].any()]
    for start in range(0, words, BLOCK_WORDS):
        stop = min(words, start + BLOCK_WORDS)
        count = [np.zeros(stop - start, dtype=np.uint64) for _ in range(counters)]
        over = np.zeros(stop - start, dtype=np.uint64)
        for n, k in enumerate(differing):
            carry = planes[k, start:stop] ^ _moved(planes[k], start, stop, distance)
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            over |= carry
            # A count above the radius: compare the counters with it, highest bit first.
            above, equal = np.zeros_like(over), ~np.zeros_like(over)
            for c in reversed(range(counters)):
                if radius >> c & 1:
                    equal &= count[c]
                else:
                    above |= equal & count[c]
                    equal &= ~count[c]
            over |= above
            if n % 4 == 3 and (over == ~np.uint64(0)).all():
                break
        near = np.flatnonzero(np.unpackbits((~over).view(np.uint8), bitorder="little"))
        found.append(near + start * 64)
    near = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
    return near[near < reach]


def linked_in_lists(lists: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the position of one that stands for it: two values of a list have
    the same exactly if links within that list join them.  ``lists`` holds runs of equal
    numbers, one run per list."""
    begins = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[begins, len(lists)])
    # Members with many after them in their list come first, so that at every distance
    # the members that still have a partner are a prefix.  Lists sorted by size keep
    # partners side by side; a mask drops partners that lie in the next list.
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    place = np.repeat(begins[order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(lists))
    after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(lists)) - 1
    planes = _planes(values[place])
    root = np.arange(len(lists))
    ends = np.cumsum(sizes)
    for distance in range(1, int(sizes[0]) if len(sizes) else 1):
        reach = int(ends[np.searchsorted(-sizes, -distance, side="left") - 1])
        near = pairs_within(planes, reach, distance, radius)
        near = near[after[near] >= distance]
        near = near[root[near] != root[near + distance]]
        if len(near):
            for i in near.tolist():
                a, b = i, i + distance
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (root[root] != root).any():
                root = root[root]
    out = np.empty(len(lists), dtype=np.int64)
    out[place] = place[root]
    return out


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """``(a, b)``: enough links between different fingerprints to join all those that a
    chain of steps of at most ``radius`` bits joins.  A list of mutually near fingerprints
    gives one link for each of its members, not one for each pair."""
    masks = []
    for left_out in itertools.combinations(range(BYTES), radius):
        mask = sum(0xFF << 8 * k for k in range(BYTES) if k not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros((0, 3), dtype=np.int64)]

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)] if len(rows) else np.zeros(0, bool)
            lists = np.cumsum(new)
            several = np.bincount(lists, minlength=1)[lists] > 1
            lists, values = lists[several], rows[several, 2]
            to = linked_in_lists(lists, values.view(np.uint64), radius) if len(values) else np.zeros(0, np.int64)
            moved = to != np.arange(len(to))
            return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[to[moved]])], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0  # the last list may go on in the next batch
            if cut:
                yield linked(np.concatenate([*held, rows[:cut]]))
                held = []
            held.append(rows[cut:])
        yield linked(np.concatenate(held))

    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask"))
                        for i, m in enumerate(masks)])
    lists = (distinct.select("fingerprint", F.explode(choices).alias("c"))
             .select(F.col("c.choice").alias("choice"),
                     F.col("fingerprint").bitwiseAND(F.col("c.mask")).alias("rest"), "fingerprint"))
    return (lists.repartition("choice", "rest").sortWithinPartitions("choice", "rest")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach.  Null and wordless texts have
    fingerprint 0 and are linked like any other.  Rows without an id share the component
    of their links but never name one, unless no row there has an id: then it is null.
    Repeated rows are linked to each other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    at = new_run_dir(spark, "near_dedup")
    found = materialize(spark, fingerprints(docs, shingle_words, id_col, text_col), f"{at}/fingerprints")
    distinct = materialize(spark, found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           f"{at}/distinct")
    parts = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    joined = materialize(spark, parts.join(distinct, "fingerprint"), f"{at}/linked")
    smallest = materialize(spark, joined.groupBy("component").agg(F.min("first_id").alias("component_id")),
                           f"{at}/smallest")
    linked = joined.select("fingerprint", "component").join(smallest, "component").drop("component")
    named = materialize(spark, distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), f"{at}/components")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are linked to one of a smaller id; all columns
    unchanged.  Rows without an id stay.  If an id is repeated, its rows stay or go
    together; they stay if one of them is the first of its group."""
    decided = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    drop = (decided.groupBy(F.col("doc_id").alias("dropped_id"))
            .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays"))
    at = new_run_dir(docs.sparkSession, "near_dedup")
    drop = materialize(docs.sparkSession, drop.select("dropped_id"), f"{at}/dropped")
    return docs.join(drop, docs[id_col] == drop["dropped_id"], "left_anti")
