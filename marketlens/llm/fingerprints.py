"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as often as it occurs.  Each of the fingerprint's
samples draws one word together with a level of its weight, by gamma-distributed numbers
that depend on the word and the sample alone.  Two texts draw the same in a sample with a
probability that equals their generalised Jaccard similarity: the sum of each word's smaller
weight over the sum of its larger one.  So the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import pieces

SAMPLES = 128
SAMPLE_BYTES = 2
WORDS_AT_ONCE = 1 << 14
ROWS_AT_ONCE = 1 << 11


def _gamma_values(levels: int = 1 << 16) -> np.ndarray:
    """Values of a gamma distribution of shape 2, equally likely, in order."""
    x = np.geomspace(1e-4, 40, 1 << 18)
    return np.interp((np.arange(levels) + 0.5) / levels, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


GAMMA = _gamma_values()
LOG_GAMMA = np.log(GAMMA)
SALTS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _random_numbers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and sample: the step ``r`` between the levels of a weight, their offset
    ``b`` in steps, and the logarithm of the value that a word of weight 1 has."""
    bits = hashes[:, None] + SALTS
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    parts = bits.view(np.uint16).reshape(*bits.shape, 4)
    r = GAMMA[parts[..., 0]]
    b = (bits >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
    return r, b, LOG_GAMMA[parts[..., 1]] - r * (1 - b)


def sample(texts: pa.Array) -> np.ndarray:
    """The samples of each text, a row of ``SAMPLES`` numbers; all 0 for one without words.

    The word with the smallest value is drawn.  Its value says which word and level it
    was, so the number kept is a hash of the value."""
    split = pc.utf8_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    names = words.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in names], dtype=np.uint64)
    of_text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    word = words.indices.to_numpy().astype(np.int64)
    if "" in names:
        given = word != names.index("")
        of_text, word = of_text[given], word[given]
    # Sorted by blocks of words and then by text, so a word's numbers are made once.
    keys, times = np.unique((word // WORDS_AT_ONCE * len(texts) + of_text) * WORDS_AT_ONCE + word % WORDS_AT_ONCE,
                            return_counts=True)
    rows, word = np.divmod(keys, WORDS_AT_ONCE)
    block, of_text = np.divmod(rows, max(len(texts), 1))
    least = np.full((len(texts), SAMPLES), np.inf, dtype=np.float32)
    for n in np.unique(block):
        r, b, single = _random_numbers(hashes[n * WORDS_AT_ONCE:(n + 1) * WORDS_AT_ONCE])
        begin, end = np.searchsorted(block, [n, n + 1])
        for at in range(begin, end, ROWS_AT_ONCE):
            some = slice(at, min(at + ROWS_AT_ONCE, end))
            w, values = word[some], single[word[some]]
            often = np.flatnonzero(times[some] > 1)
            weight = np.log(times[some][often]).astype(np.float32)[:, None]
            values[often] -= r[w[often]] * np.floor(weight / r[w[often]] + b[w[often]])
            starts = np.flatnonzero(np.diff(of_text[some], prepend=-1))
            held = of_text[some][starts]
            least[held] = np.minimum(least[held], np.minimum.reduceat(values, starts, axis=0))
    kept = (least.view(np.uint32) * np.uint32(2654435761) >> np.uint32(16)).astype(">u2")
    kept[np.isinf(least)] = 0
    return kept


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a binary fingerprint for each text column in ``columns``, which maps the
    text's name to the new one; the texts themselves are dropped.

    Words are what white space separates, as written.  Equal texts have equal fingerprints.
    Null, empty and blank texts have no words and share one fingerprint, all zeros.  Whole
    texts are read, a few megabytes at a time.  Repeated rows stay, and an empty table gives an
    empty result.  Other columns stay as they are, but must not have the new names.
    """
    others = [f for f in docs.schema.fields if f.name not in columns]
    texts = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, texts[0]):
            columns_of = [pc.fill_null(piece.column(t), "") for t in texts]
            found = sample(pa.concat_arrays(columns_of))
            made = [pa.array([row.tobytes() for row in found[n * len(piece):(n + 1) * len(piece)]], pa.binary())
                    for n in range(len(texts))]
            yield pa.RecordBatch.from_arrays([piece.column(f.name) for f in others] + made,
                                             [f.name for f in others] + list(columns.values()))

    schema = docs.select(*[F.col(f"`{f.name}`") for f in others],
                         *[F.lit(b"").alias(name) for name in columns.values()]).schema
    return docs.mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1; about the generalised
    Jaccard similarity of the texts' words, give or take 0.05."""
    def part(of: Column, n: Column) -> Column:
        return F.substring(of, n * SAMPLE_BYTES + 1, F.lit(SAMPLE_BYTES))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda n: part(one, n) == part(other, n))
    return F.size(same) / SAMPLES
