"""Text quality by a small convolutional network over bytes.

Every filter reads a chunk of ``WIDTH`` bytes; chunks overlap and cover the whole text.  A
filter's answer for a text is its largest over all chunks, and a logistic layer
combines the answers into the probability that the text is good.  As bytes are
categories, a filter is a table of one weight for each place and byte value, and a
convolution is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import ids_and_texts, pieces

WIDTH = 8
STRIDE = 4
FILTERS = 16
PAD = 256  # stands after a text's last byte
CHUNKS_AT_ONCE = 65_536


@dataclass
class ByteConvNet:
    """``tables[place, byte, filter]``, the filters' ``weights`` and the ``bias``."""

    tables: np.ndarray
    weights: np.ndarray
    bias: float

    def answers(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest response, the chunk where it stands, and the text's
        byte values with padding.  An empty text is one chunk of padding."""
        chunks = max(1, -(-(len(text) - WIDTH) // STRIDE) + 1)
        values = np.full((chunks - 1) * STRIDE + WIDTH, PAD, dtype=np.int64)
        values[:len(text)] = np.frombuffer(text, dtype=np.uint8)
        best = np.full(self.tables.shape[2], -np.inf, dtype=np.float32)
        where = np.zeros(self.tables.shape[2], dtype=np.int64)
        for start in range(0, chunks, CHUNKS_AT_ONCE):
            some = values[start * STRIDE:(min(chunks, start + CHUNKS_AT_ONCE) - 1) * STRIDE + WIDTH]
            last = len(some) - WIDTH + 1
            found = self.tables[0].take(some[0:last:STRIDE], axis=0)
            for place in range(1, WIDTH):
                found += self.tables[place].take(some[place:last + place:STRIDE], axis=0)
            at = found.argmax(axis=0)
            top = found[at, np.arange(found.shape[1])]
            where = np.where(top > best, at + start, where)
            best = np.maximum(best, top)
        return best, where, values

    def score(self, text: bytes) -> float:
        logit = float(np.tanh(self.answers(text)[0]) @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(texts: list[bytes], good: np.ndarray, epochs: int = 20, rate: float = 0.02, seed: int = 7) -> ByteConvNet:
    """Fit the network by stochastic gradient descent (Adam) on labelled texts.  Both
    labels weigh the same in training; the bias is then set back to the labels' true
    odds.  With a single label, or no texts, every score is that label's share."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet(rng.normal(0, 0.1, (WIDTH, PAD + 1, FILTERS)).astype(np.float32),
                      rng.normal(0, 0.5, FILTERS), 0.0)
    share = (good.sum() + 1) / (len(good) + 2)
    if not 0 < good.sum() < len(good):
        return ByteConvNet(net.tables, np.zeros(FILTERS), float(np.log(share / (1 - share))))
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    places = np.arange(WIDTH)[:, None]
    state = [np.zeros_like(net.tables), np.zeros_like(net.tables), np.zeros(FILTERS + 1), np.zeros(FILTERS + 1)]
    step, batch = 0, 32
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            slope, out = np.zeros_like(net.tables), np.zeros(FILTERS + 1)
            for i in some:
                best, where, values = net.answers(texts[i])
                pooled = np.tanh(best)
                logit = np.clip(pooled @ net.weights + net.bias, -30, 30)
                error = weight[i] * (1 / (1 + np.exp(-logit)) - good[i]) / len(some)
                out += error * np.r_[pooled, 1.0]
                seen = values[where[None, :] * STRIDE + places]
                slope[places, seen, np.arange(FILTERS)] += error * net.weights * (1 - pooled ** 2)
            step += 1
            moved = []
            for k, g in ((0, slope), (2, out)):
                state[k] = 0.9 * state[k] + 0.1 * g
                state[k + 1] = 0.99 * state[k + 1] + 0.01 * g * g
                moved.append(rate * (state[k] / (1 - 0.9 ** step))
                             / (np.sqrt(state[k + 1] / (1 - 0.99 ** step)) + 1e-8))
            net.tables -= moved[0].astype(np.float32)
            net.weights = net.weights - moved[1][:-1]
            net.bias -= float(moved[1][-1])
    return ByteConvNet(net.tables, net.weights, net.bias + float(np.log(share / (1 - share))))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_bytes: int = 24_000_000,
        text_bytes: int = 240_000, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> ByteConvNet:
    """Train on a bounded sample of the labelled documents.

    The sample is at most ``sample_rows`` documents in the order of a hash of their id, the
    same for every run and partitioning.  Texts of over ``text_bytes`` are left out of it, and
    so are those that would bring it over ``sample_bytes``; the next ones still take part.
    Rows without a label take no part.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("good"))
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample_rows)
    rows = ids_and_texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
    rows = rows.select(F.xxhash64("doc_id").alias("place"), "doc_id", "good", F.octet_length("text").alias("size"),
                       F.col("text").cast("binary").alias("text"))
    texts, good, held = [], [], 0
    for row in rows.where(F.col("size") <= text_bytes).orderBy("place", "doc_id", "good", "text").toLocalIterator():
        if held + row["size"] > sample_bytes:
            continue
        held += row["size"]
        texts.append(bytes(row["text"]))
        good.append(row["good"])
    return train(texts, np.array(good, dtype=np.int64))


def score(docs: DataFrame, net: ByteConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row, null and empty texts included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [net.score(t) for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, pa.float64())],
                                             ["doc_id", "score"])

    rows = ids_and_texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: ByteConvNet, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, all columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            texts = piece.column(text_col).to_pylist()
            good = [net.score((t or "").encode()) >= threshold for t in texts]
            yield piece.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
