"""Packing tokenized documents into training sequences of fixed length.

Pieces of documents are dealt into groups of bounded size that are packed on their own,
each losing at most part of one sequence.  A group starts from best fit; a local search
then empties bins: it moves one or two pieces, or exchanges them for one, between bins that
are not full, until no such step helps.  Every step makes the sum of squared fills grow, so
the search ends.  An index by free room and piece length finds the next step directly.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import PIECE_BYTES, ids_and_texts, pieces
from marketlens.llm.token_ids import encoder
from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

GROUP_PIECES = 50_000
PIECE_SCHEMA = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` in bins: longest first, each into the fullest bin with room."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit n is set if a bin has room for exactly n more
    bins: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b, room = len(bins), capacity
            bins.append([])
        bins[b].append(i)
        if room > n:
            by_room.setdefault(room - n, []).append(b)
            rooms |= 1 << (room - n)
    return bins


class OpenBins:
    """Finds a bin by how long a piece fits in after one of its own pieces was taken out."""

    def __init__(self) -> None:
        self._fits = 0  # bit n is set if something of length n fits into some bin exactly
        self._given: dict[int, int] = {}  # by n: bit m is set if a piece of length m has to go for it
        self._bins: dict[tuple[int, int], dict[int, None]] = {}

    def add(self, b: int, room: int, lengths: set[int]) -> None:
        for m in (0, *lengths):
            self._bins.setdefault((room + m, m), {})[b] = None
            self._given[room + m] = self._given.get(room + m, 0) | 1 << m
            self._fits |= 1 << room + m

    def remove(self, b: int, room: int, lengths: set[int]) -> None:
        for m in (0, *lengths):
            held = self._bins[room + m, m]
            del held[b]
            if not held:
                del self._bins[room + m, m]
                self._given[room + m] ^= 1 << m
                if not self._given[room + m]:
                    self._fits ^= 1 << room + m

    def find(self, n: int, slack: int) -> tuple[int, int, int] | None:
        """``(room left, length given back, bin)`` where length ``n`` leaves the least room, under
        ``slack``, and a shorter piece or none goes back."""
        fits = self._fits >> n & (1 << slack) - 1
        while fits:
            left = (fits & -fits).bit_length() - 1
            given = self._given[n + left]
            back = (given & -given).bit_length() - 1
            if back < n:
                return left, back, next(iter(self._bins[n + left, back]))
            fits &= fits - 1
        return None


def empty_bins(bins: list[list[int]], size: list[int], capacity: int) -> list[list[int]]:
    """Local search over bins that are not full, emptiest first.  It stops when as few bins
    are left as the total allows, or when no exchange between any two bins helps."""
    bins = [list(b) for b in bins]
    fill = [sum(size[i] for i in b) for b in bins]
    fewest, count = -(-sum(size) // capacity), len(bins)
    index, changed = OpenBins(), True

    def lengths(b: int) -> set[int]:
        return {size[i] for i in bins[b]}

    def take(b: int, n: int) -> int:
        return bins[b].pop(next(k for k, i in enumerate(bins[b]) if size[i] == n))

    for b in range(len(bins)):
        if fill[b] < capacity:
            index.add(b, capacity - fill[b], lengths(b))
    while changed and count > fewest:
        changed = False
        for b in sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], b)):
            if fill[b] == capacity or count == fewest:
                continue
            index.remove(b, capacity - fill[b], lengths(b))
            while bins[b]:
                own = Counter(size[i] for i in bins[b])
                some = sorted(own)
                out = [(n,) for n in some] + [(n, m) for k, n in enumerate(some) for m in some[:k + 1] if n > m or own[n] > 1]
                best, step = 0, None
                for moved in out:
                    n = sum(moved)
                    found = index.find(n, capacity - fill[b])
                    if found:
                        gain = (n - found[1]) * (capacity - found[0] - fill[b])
                        if gain > best:
                            best, step = gain, (moved, found)
                if step is None:
                    break
                moved, (left, back, target) = step
                index.remove(target, capacity - fill[target], lengths(target))
                given = [take(target, back)] if back else []
                bins[target] += [take(b, n) for n in moved]
                bins[b] += given
                fill[b] -= sum(moved) - back
                fill[target] = capacity - left
                if left:
                    index.add(target, left, lengths(target))
                changed = True
            if bins[b]:
                index.add(b, capacity - fill[b], lengths(b))
            else:
                count -= 1
    return [b for b in bins if b]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text", text_bytes: int = PIECE_BYTES,
         words: int = 350_000) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``capacity``: their
    position, length and the CRC-32 of their ids.  ``row`` tells repeated ids apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in pieces(batches, size=text_bytes):
            rows = []
            encoded = encoder(tokenizer, words=words).encode(batch.column("text"))
            for doc, row, ids in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), encoded):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, row, n, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                ["doc_id", "row", "piece", "start", "length", "ids_crc32"])

    rows = ids_and_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", group_pieces: int = GROUP_PIECES,
         text_bytes: int = PIECE_BYTES,
         words: int = 350_000) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, a row per piece.

    Null and empty texts are a piece of just the end id.  Only documents longer than a
    sequence are cut.  Repeated rows are packed separately.  Full pieces are sequences
    of their own; an empty table gives an empty result.  A task encodes ``text_bytes`` of text
    at a time and remembers ``words`` words: more is faster and takes more memory.
    """
    spark = docs.sparkSession
    found = materialize(spark, tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, text_bytes,
                                                words),
                        f"{new_run_dir(spark, 'packing')}/pieces")
    full = F.col("length") == capacity
    groups = -(-found.where(~full).count() // group_pieces) or 1

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["row", "piece"]).reset_index(drop=True)
        size = group["length"].tolist()
        sequence, offset = np.zeros(len(size), dtype=np.int64), np.zeros(len(size), dtype=np.int64)
        for n, members in enumerate(empty_bins(best_fit(size, capacity), size, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = n, at
                at += size[i]
        # Groups take every groups-th number, from the even ones.
        group["sequence_id"] = (sequence * groups + group["group"]) * 2
        group["offset"] = offset
        return group[columns]

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = (found.where(~full).withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
              .groupBy("group").applyInPandas(run, "doc_id long, piece int, start long, length long, "
                                                   "ids_crc32 long, sequence_id long, offset long"))
    whole = found.where(full).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)
