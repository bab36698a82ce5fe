"""Exact-size sampling with replacement in one pass.

``DataFrame.sample`` only hits its size in expectation.  Here every draw gives each row a
pseudo-random number, made from the seed, the draw and the row's key, and takes the row with
the smallest.  Copies of a row have the same number, so they stand for one row without being
removed first.  Each task passes on its best row for each draw, and nothing is sorted or
written.  The keys and the seed alone decide the result, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBERS_AT_ONCE = 1 << 20


def _mixed(bits: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on all bits of ``bits``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


def sample_with_replacement(df: DataFrame, key: str, n: int, seed: int, draw: str = "draw") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement from the distinct rows of ``df``
    (rows sharing ``key`` must be copies), numbered by ``draw`` from 1.

    The work is ``n`` numbers for each row, which suits samples of up to some thousand rows.  An
    empty input is an error unless ``n`` is 0.
    """
    if n > 0 and df.isEmpty():
        raise ValueError("cannot sample from an empty input")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = _mixed(np.arange(1, n + 1, dtype=np.uint64) + (np.uint64(seed % (1 << 32)) << np.uint64(32)))
        least, rows = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64), None
        for batch in batches:
            step = max(1, NUMBERS_AT_ONCE // n)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                numbers = _mixed(part.column(0).to_numpy().view(np.uint64)[:, None] ^ salts)
                first = numbers.argmin(axis=0)
                found = numbers[first, np.arange(n)]
                # Row i of both stands for draw i; the smaller number's row stays.
                both = part.take(pa.array(first)) if rows is None else pa.Table.from_batches(
                    [rows, part.take(pa.array(first))]).take(np.arange(n) + n * (found < least)).combine_chunks().to_batches()[0]
                rows, least = both, np.minimum(least, found)
        if rows is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(1, n + 1, dtype=np.int32)), pa.array((least >> np.uint64(1)).astype(np.int64)),
                 *rows.columns[1:]], ["_draw", "_number", *rows.schema.names[1:]])

    hashed = df.select(F.xxhash64(key).alias("_hash"), "*")
    kept = df.select(F.lit(0).alias("_draw"), F.lit(0).cast("long").alias("_number"), "*").schema
    if n <= 0:
        return df.limit(0).select(F.lit(0).alias(draw), "*")
    candidates = hashed.mapInArrow(best, kept)
    drawn = candidates.groupBy("_draw").agg(F.min_by(F.struct(*df.columns), F.col("_number")).alias("_row"))
    return drawn.select(F.col("_draw").alias(draw), "_row.*").orderBy(draw)
