"""Token files that stay searchable while compressed: a wavelet matrix per shard.

A wavelet matrix keeps a sequence of numbers as bit planes.  The first holds every
number's highest bit; the numbers are then stably sorted by it before the next plane is
taken.  With running counts of ones, any token can be read, and a token's occurrences
counted or found, by one step per plane.

A shard is one Parquet row with its planes, counts and document lengths, written by Spark
under its commit protocol, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.texts import ids_and_texts, pieces
from marketlens.llm.token_ids import encoder

SHARD_TOKENS = 500_000  # a plane fits in a core's cache
TEXT_BYTES = 8_000_000  # of text that a task encodes at a time
COUNT_EVERY = 512  # bits between two stored counts of ones
SHARD_SCHEMA = ("first_doc long, part int, shard int, part_start long, tokens long, doc_ids binary, "
                "doc_lengths binary, planes array<binary>, counts array<binary>")


class WaveletMatrix:
    """``planes`` of packed bits, highest first, over a sequence of ``length`` numbers, and
    the ``counts`` of ones before every 512th bit of each."""

    def __init__(self, length: int, planes: list[bytes], counts: list[bytes]) -> None:
        self.length = length
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, dtype="<u4") for c in counts]
        self.zeros = [length - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, numbers: np.ndarray) -> WaveletMatrix:
        highest = int(numbers.max()) if len(numbers) else 0
        kind = np.uint16 if highest < 1 << 16 else np.uint32
        rest = numbers.astype(kind, copy=False)
        planes, counts = [], []
        for bit in reversed(range(max(1, highest.bit_length()))):
            ones = (rest & kind(1 << bit)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(-(-len(packed) * 8 // COUNT_EVERY) * COUNT_EVERY // 8, dtype=np.uint8)
            words[:len(packed)] = packed
            sums = np.bitwise_count(words.view(np.uint64)).reshape(-1, COUNT_EVERY // 64).sum(axis=1)
            planes.append(packed.tobytes())
            counts.append(np.r_[0, np.cumsum(sums)].astype("<u4").tobytes())
            rest = np.concatenate([np.compress(~ones, rest), np.compress(ones, rest)])
        return cls(len(numbers), planes, counts)

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // COUNT_EVERY
        begin = block * COUNT_EVERY // 8
        found = int(self.counts[plane][block]) + int(np.bitwise_count(self.planes[plane][begin:end // 8]).sum())
        return found + (int(self.planes[plane][end // 8]) & (1 << end % 8) - 1).bit_count() if end % 8 else found

    def __getitem__(self, at: int) -> int:
        """The number at position ``at``."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for k, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> at % 8 & 1
            ones = self._ones(k, at)
            at = self.zeros[k] + ones if one else at - ones
            value = value * 2 + one
        return value

    def _span(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` numbers stand after the
        last plane."""
        start = 0
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            before, within = self._ones(k, start), self._ones(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = self.zeros[k] + before, self.zeros[k] + within
            else:
                start, end = start - before, end - within
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs among the first ``end`` numbers (all by default)."""
        start, stop = self._span(value, self.length if end is None else end)
        return stop - start

    def _select(self, plane: int, one: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit of a plane that equals ``one``."""
        counts = self.counts[plane].astype(np.int64)
        if not one:
            counts = np.minimum(np.arange(len(counts)) * COUNT_EVERY, self.length) - counts
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        begin = block * COUNT_EVERY
        bits = np.unpackbits(self.planes[plane][begin // 8:(begin + COUNT_EVERY) // 8], bitorder="little")
        return begin + int(np.flatnonzero(bits == one)[nth - int(counts[block])])

    def find(self, value: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``value``."""
        start, end = self._span(value, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for k in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, one, at - self.zeros[k] if one else at)
        return at

    def numbers(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        values = np.zeros(self.length, dtype="<u4" if len(self.planes) > 16 else "<u2")
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            before = np.empty_like(values)
            before[np.flatnonzero(~ones)] = values[:self.zeros[k]]
            before[np.flatnonzero(ones)] = values[self.zeros[k]:] | values.dtype.type(1 << (len(self.planes) - 1 - k))
            values = before
        return values


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Write every document's ids and ``end_id`` to ``path`` in ascending order of id.

    Documents are dealt by ranges of their id, so neighbouring shards hold neighbouring
    ids.  A shard ends before it would pass ``shard_tokens``; a longer document has one to
    itself.  Null texts are empty.  Rows with equal ids follow in order of their text, those
    without an id come first, and an empty table writes no shards.
    """
    from pyspark import TaskContext

    def shard(part: int, n: int, start: int, held: list[tuple[int | None, bytes]], kind: np.dtype) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join([t for _, t in held]), dtype=kind)
        matrix = WaveletMatrix.build(ids)
        # The smallest long marks a row without an id.
        names = np.array([np.iinfo(np.int64).min if d is None else d for d, _ in held], dtype="<i8")
        lengths = np.array([len(t) // kind.itemsize for _, t in held], dtype="<i8")
        row = {"first_doc": int(names[0]), "part": part, "shard": n, "part_start": start, "tokens": len(ids),
               "doc_ids": names.tobytes(), "doc_lengths": lengths.tobytes(),
               "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts]}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("first_doc", pa.int64()), ("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()),
            ("tokens", pa.int64()), ("doc_ids", pa.binary()), ("doc_lengths", pa.binary()),
            ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer, compact=True, words=700_000)
        kind = np.dtype(tokens.kind)
        end = np.array([end_id], dtype=kind).tobytes()
        part, n, start, size, held = TaskContext.get().partitionId(), 0, 0, 0, []
        for batch in pieces(batches, size=TEXT_BYTES):
            encoded = tokens.encode(batch.column("text"))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                count = len(ids) // kind.itemsize + 1
                if held and size + count > shard_tokens:
                    yield shard(part, n, start, held, kind)
                    n, start, size, held = n + 1, start + size, 0, []
                held.append((doc, ids + end))
                size += count
        if held:
            yield shard(part, n, start, held, kind)

    (ids_and_texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SHARD_SCHEMA)
     .write.mode("errorifexists").option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, decoded from the shards;
    ``start`` counts the ids of all documents before it.  Only one total for each range
    of ids reaches the driver."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = (shards.groupBy("part").agg(F.min("first_doc").alias("first"), F.sum("tokens").alias("tokens"))
              .orderBy("first", "part").collect())
    starts, at = {}, 0
    for t in totals:
        starts[t["part"]] = at
        at += t["tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(row["tokens"], row["planes"], row["counts"]).numbers().astype("<u4")
                lengths = np.frombuffer(row["doc_lengths"], dtype="<i8")
                names = np.frombuffer(row["doc_ids"], dtype="<i8")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [zlib.crc32(ids[b:e]) for b, e in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == np.iinfo(np.int64).min),
                     pa.array(begins + row["part_start"] + starts[row["part"]]), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.select("part", "part_start", "tokens", "doc_ids", "doc_lengths", "planes", "counts")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
