"""Scoring documents by masked pseudo-likelihood under a small model of words.

The model sees three words on either side of a masked one and gives a probability for each
word it could be.  A document's score is the sum of the log-probabilities of all its words,
each predicted from both sides.

Words are taken with the space before them; runs of punctuation and white space count as
words too.  Spark counts them in all texts; the most frequent ones form the vocabulary.  Any
other word is the one token "rare", spelled by how frequent letters are, so every text is
scored whole.  The network predicts a word's group, in two steps among 40 branches.  The most
frequent words lie in different groups, and within a group a word has its share of the counts.

Texts are written once as token numbers.  Every task trains on its share of them, and the
weights are averaged after each round, a few at a time.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import ids_and_texts, pieces
from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

SIDE = 3
HIDDEN = 16
BRANCH = 40
GROUPS = BRANCH ** 2
EDGE, RARE = 0, 1  # what stands beyond a text's ends, and a word outside the vocabulary
UNKNOWN = RARE.to_bytes(2, "little")
MOST_WORDS = 40 * GROUPS - 2
LEAST_TIMES = 3
TASK_TOKENS = 10_000_000
LEAST_TOKENS = 2_000_000  # texts with fewer tokens are passed over again
AVERAGED = 32  # networks that are averaged at once
ENCODED = "doc_id long, n_bytes long, rare_letters double, tokens binary"
TOKEN = re.compile(r" ?\w+| ?[^\w\s]+|\s+")
MARKS = frozenset(string.punctuation) - {"_"}


def chunks(texts: pa.Array) -> tuple[pa.ListArray, pa.DictionaryArray]:
    """What blanks separate in each text, and the different ones of all texts with their places.
    An empty text has one, which is empty."""
    split = pc.split_pattern(texts, " ")
    return split, split.flatten().dictionary_encode()


def words_of(chunk: str) -> list[str]:
    """The words of what stands between two blanks; the first one carries the blank before it."""
    if chunk.isalnum():
        return [" " + chunk]
    if chunk[-1:] in MARKS and chunk[:-1].isalnum():
        return [" " + chunk[:-1], chunk[-1]]
    return TOKEN.findall(" " + chunk)


class Vocabulary:
    """Numbers for words, from the most frequent one on, and what rare words' letters cost.

    ``letters`` says how often each byte occurs, and last how often a word ends."""

    def __init__(self, words: list[str], letters: np.ndarray) -> None:
        self.words = words
        self._tokens = {w: n.to_bytes(2, "little") for n, w in enumerate(words, RARE + 1)}
        self._letters = np.log((letters + 1) / (letters + 1).sum()).tolist()

    def __len__(self) -> int:
        return RARE + 1 + len(self.words)

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """The tokens of each text, and the log-probability of its rare words' letters."""
        split, found = chunks(texts)
        ids, costs, letters = [], [], self._letters
        for chunk in found.dictionary.to_pylist():
            cost, tokens = 0.0, []
            for w in words_of(chunk):
                token = self._tokens.get(w)
                if token is None:
                    token = UNKNOWN
                    cost += sum([letters[b] for b in w.encode()]) + letters[-1]
                tokens.append(token)
            ids.append(b"".join(tokens))
            costs.append(cost)
        joined = pa.array(ids, pa.large_binary()).take(found.indices)
        if not len(texts):
            return [], np.zeros(0)
        at = split.offsets.to_numpy()
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[at] // 2
        tokens = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint16)
        total = np.r_[0.0, np.cumsum(np.array(costs)[found.indices.to_numpy()])]
        some = pc.binary_length(texts).to_numpy() > 0
        return [tokens[a:b if full else a] for a, b, full in zip(ends, ends[1:], some)], (total[at[1:]] - total[at[:-1]]) * some


def windows(texts: list[np.ndarray], first: int = 0, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each token of the texts, or every ``step``-th from ``first`` on, its neighbours, the left ones
    first, and the token itself; neighbours have a row for each place."""
    gap = np.full(SIDE, EDGE, dtype=np.uint16)
    values = np.concatenate([gap, *(part for t in texts for part in (t, gap))])
    at = np.flatnonzero(values != EDGE)[first::step]
    return np.stack([values[at + k] for k in range(-SIDE, SIDE + 1) if k]), values[at]


class WordNetwork:
    """A vocabulary and the network's weights by name."""

    def __init__(self, vocabulary: Vocabulary, shares: np.ndarray, weights: dict[str, np.ndarray]) -> None:
        self.vocabulary, self.shares, self.weights = vocabulary, shares, weights

    @classmethod
    def fresh(cls, vocabulary: Vocabulary, counts: np.ndarray, seed: int = 3) -> WordNetwork:
        """Random weights; without its neighbours a token has its share of ``counts``."""
        rng = np.random.default_rng(seed)
        counts = np.maximum(np.pad(counts, (0, max(0, GROUPS - len(counts)))), 0.1)
        group = np.arange(len(counts)) % GROUPS
        totals = np.bincount(group, counts, GROUPS)
        by_branch = totals.reshape(BRANCH, BRANCH).T  # a token's first branch is its number modulo BRANCH
        weights = {"tokens": rng.normal(0, 0.3, (len(vocabulary), HIDDEN)), "places": rng.normal(0, 1, (2 * SIDE, HIDDEN)),
                   "bias": np.zeros(HIDDEN), "first": rng.normal(0, 0.05, (HIDDEN, BRANCH)),
                   "first_bias": np.log(by_branch.sum(axis=1) / totals.sum()),
                   "second": rng.normal(0, 0.05, (BRANCH, HIDDEN, BRANCH)),
                   "second_bias": np.log(by_branch / by_branch.sum(axis=1, keepdims=True))}
        shares = np.log(counts / totals[group]).astype(np.float32)
        return cls(vocabulary, shares, {k: v.astype(np.float32) for k, v in weights.items()})

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        total = np.repeat(self.weights["bias"][None], around.shape[1], axis=0)
        for near, place in zip(around, self.weights["places"]):
            part = self.weights["tokens"].take(near, axis=0)
            part *= place
            total += part
        return np.tanh(total, out=total)

    @staticmethod
    def _chosen(logits: np.ndarray, branch: np.ndarray) -> np.ndarray:
        """The log-probability of each row's ``branch``."""
        np.clip(logits, -60, 60, out=logits)
        chosen = logits.ravel()[np.arange(len(branch)) * BRANCH + branch]
        return chosen - np.log(np.exp(logits, out=logits) @ np.ones(BRANCH, dtype=np.float32))

    @staticmethod
    def _error(logits: np.ndarray, branch: np.ndarray) -> np.ndarray:
        """The slope of the negative log-probability of each row's ``branch`` by ``logits``."""
        at = np.arange(len(branch)) * BRANCH + branch
        np.clip(logits, -60, 60, out=logits)
        error = np.exp(logits, out=logits)
        total = error @ np.ones(BRANCH, dtype=np.float32)
        error /= total[:, None]
        error.ravel()[at] -= 1
        return error

    def _second(self, hidden: np.ndarray, spans: list[tuple[int, int, int]], first: np.ndarray) -> np.ndarray:
        logits = self.weights["second_bias"].take(first, axis=0)
        for n, a, b in spans:
            logits[a:b] += hidden[a:b] @ self.weights["second"][n]
        return logits

    @staticmethod
    def _branches(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """First and second branch of ``tokens``, which are in order of the first, and where each begins and ends."""
        first = tokens % BRANCH
        ends = np.searchsorted(first, np.arange(BRANCH + 1)).tolist()
        return first, tokens // BRANCH % BRANCH, [(n, a, b) for n, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]

    def log_probabilities(self, around: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The log-probability of each token between its neighbours."""
        out = np.empty(len(tokens))
        for start in range(0, len(tokens), 1 << 14):
            order = np.argsort((tokens[start:start + (1 << 14)] % BRANCH).astype(np.uint8), kind="stable") + start
            some = tokens[order]
            first, second, spans = self._branches(some)
            hidden = self._hidden(around[:, order])
            out[order] = (self._chosen(hidden @ self.weights["first"] + self.weights["first_bias"], first)
                          + self._chosen(self._second(hidden, spans, first), second) + self.shares[some])
        return out

    def train(self, around: np.ndarray, tokens: np.ndarray, squares: dict[str, np.ndarray], rate: float,
              batch: int = 1 << 13) -> None:
        """A pass over windows by AdaGrad, whose ``squares`` go on from pass to pass."""
        w = self.weights
        steps = -(-len(tokens) // batch)
        for step in range(steps):
            near, some = around[:, step::steps], tokens[step::steps]
            order = np.argsort((some % BRANCH).astype(np.uint8), kind="stable")
            near, (first, second, spans) = near[:, order], self._branches(some[order])
            hidden = self._hidden(near)
            error = self._error(hidden @ w["first"] + w["first_bias"], first)
            below = error @ w["first"].T
            slope = {"first": hidden.T @ error, "first_bias": error.sum(axis=0)}
            error = self._error(self._second(hidden, spans, first), second)
            slope["second"], slope["second_bias"] = np.zeros_like(w["second"]), np.zeros_like(w["second_bias"])
            for n, a, b in spans:
                slope["second"][n] = hidden[a:b].T @ error[a:b]
                slope["second_bias"][n] = error[a:b].sum(axis=0)
                below[a:b] += error[a:b] @ w["second"][n].T
            below *= 1 - hidden * hidden
            slope["bias"] = below.sum(axis=0)
            changed = {k: (slice(None), g) for k, g in slope.items()}
            # The neighbours' own weights change for one place a step, in turn.
            places = [step % (2 * SIDE)]
            changed["places"] = places, np.stack([np.einsum("ij,ij->j", below, w["tokens"].take(near[n], axis=0)) for n in places])
            flat = near[places].ravel()
            by_token = np.argsort(flat, kind="stable")
            flat = flat[by_token]
            begins = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
            moved = np.concatenate([below * w["places"][n] for n in places]).take(by_token, axis=0)
            changed["tokens"] = flat[begins], np.add.reduceat(moved, begins, axis=0)
            for k, (rows, g) in changed.items():
                g /= len(first)
                square = squares[k][rows] + g * g
                squares[k][rows] = square
                w[k][rows] -= rate * g / np.sqrt(square)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, times)``: how often each word occurs in all texts.  What stands between blanks is
    counted first, so each different piece is split into words once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: Counter[str] = Counter()
            for chunk, times in zip(batch.column("chunk").to_pylist(), batch.column("times").to_pylist()):
                for word in words_of(chunk):
                    held[word] += times
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                             ["word", "times"])

    found = docs.where(F.col(text_col) != "").select(F.explode(F.split(text_col, " ")).alias("chunk"))
    return (found.groupBy("chunk").agg(F.count("*").alias("times")).mapInArrow(run, "word string, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def count_letters(counted: DataFrame) -> np.ndarray:
    """How often each byte occurs in ``counted`` words, and last how often a word ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(257)
        for batch in batches:
            words, times = batch.column("word").cast(pa.binary()), batch.column("times").to_numpy()
            lengths = pc.binary_length(words).to_numpy()
            held = np.frombuffer(b"".join(words.to_pylist()), dtype=np.uint8)
            total += np.bincount(held, np.repeat(times, lengths), 257)
            total[-1] += times.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(257, dtype=np.int32)), pa.array(total)], ["letter", "times"])

    found = np.zeros(257)
    for r in counted.mapInArrow(run, "letter int, times double").groupBy("letter").agg(F.sum("times")).collect():
        found[r[0]] = r[1]
    return found


def fresh_network(docs: DataFrame, text_col: str = "text") -> WordNetwork:
    """An untrained network whose vocabulary and shares come from the words of all texts."""
    spark = docs.sparkSession
    counted = materialize(spark, count_words(docs, text_col), f"{new_run_dir(spark, 'language_model')}/words")
    frequent = (counted.where(F.col("times") >= LEAST_TIMES).orderBy(F.desc("times"), "word").limit(MOST_WORDS)
                .toPandas())
    total = counted.agg(F.sum("times")).first()[0] or 0
    times = frequent["times"].to_numpy(dtype=float)
    return WordNetwork.fresh(Vocabulary(frequent["word"].tolist(), count_letters(counted)),
                             np.r_[0, total - times.sum(), times])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as token numbers, written once for training and scoring."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            tokens, letters = vocabulary.encode(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pc.binary_length(piece.column("text")).cast(pa.int64()), pa.array(letters),
                 pa.array([t.tobytes() for t in tokens], pa.binary())], ["doc_id", "n_bytes", "rare_letters", "tokens"])

    spark = docs.sparkSession
    return materialize(spark, ids_and_texts(docs, id_col, text_col).mapInArrow(run, ENCODED),
                       f"{new_run_dir(spark, 'language_model')}/tokens")


def _windows_of(piece: pa.RecordBatch, first: int = 0, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    return windows([np.frombuffer(t, dtype=np.uint16) for t in piece.column("tokens").to_pylist()], first, step)


def train(network: WordNetwork, encoded: DataFrame, rounds: int = 2, rate: float = 0.3) -> WordNetwork:
    """``network`` after training on every token of all texts, which :func:`encode` wrote.

    Each round takes its share of the tokens.  Every task goes on from the shared weights with
    its part of them, and the results are averaged, a task weighing as many tokens as it saw.
    ``AVERAGED`` of them meet in a task at most.  Only averaged weights reach the driver.  Without
    any token the network stays as it is.
    """
    spark = encoded.sparkSession
    at = new_run_dir(spark, "language_model")
    total = encoded.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    if not total:
        return network
    total //= 2
    shapes, passes = {k: v.shape for k, v in network.weights.items()}, -(-LEAST_TOKENS // total)
    for turn in range(rounds):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = WordNetwork(network.vocabulary, network.shares, {k: v.copy() for k, v in network.weights.items()})
            squares = {k: np.full_like(v, 1e-8) for k, v in own.weights.items()}
            seen = 0
            for piece in pieces(batches, "tokens", 4_000_000):
                around, tokens = _windows_of(piece, turn, rounds)
                for _ in range(passes):
                    own.train(around, tokens, squares, rate / (turn + 1))
                seen += len(tokens)
            if seen:
                flat = np.concatenate([own.weights[k].ravel() for k in shapes])
                yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([flat.tobytes()])], ["seen", "weights"])

        def mean(group: pd.DataFrame) -> pd.DataFrame:
            seen = group["seen"].sum()
            average = sum(np.frombuffer(v, dtype=np.float32) * (s / seen) for v, s in zip(group["weights"], group["seen"]))
            return pd.DataFrame({"seen": [seen], "weights": [average.astype(np.float32).tobytes()]})

        tasks = -(-total // TASK_TOKENS)
        trained = materialize(spark, encoded.select("tokens").coalesce(tasks).mapInArrow(run, "seen double, weights binary")
                              .withColumn("task", F.spark_partition_id()), f"{at}/round_{turn}_0")
        step = 0
        while tasks > 1:
            tasks, step = -(-tasks // AVERAGED), step + 1
            trained = materialize(spark, trained.groupBy((F.col("task") % tasks).alias("task")).applyInPandas(
                lambda key, group: mean(group).assign(task=key[0]), "seen double, weights binary, task int"), f"{at}/round_{turn}_{step}")
        flat, begin, merged = np.frombuffer(trained.first()["weights"], dtype=np.float32), 0, {}
        for k, shape in shapes.items():
            n = int(np.prod(shape))
            merged[k] = flat[begin:begin + n].reshape(shape)
            begin += n
        network = WordNetwork(network.vocabulary, network.shares, merged)
    return network


def score(encoded: DataFrame, network: WordNetwork) -> DataFrame:
    """``(doc_id, n_bytes, log_probability, mean_log_probability)`` of every whole text that
    :func:`encode` wrote with the network's vocabulary.

    ``log_probability`` sums the natural log-probability of each token given its neighbours;
    the mean is that per byte.  Null and empty texts have sum 0 and no mean.  Repeated rows
    stay and have equal scores.  An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "tokens"):
            around, tokens = _windows_of(piece)
            sums = np.r_[0.0, np.cumsum(network.log_probabilities(around, tokens))]
            ends = np.r_[0, np.cumsum(pc.binary_length(piece.column("tokens")).to_numpy() // 2)]
            total = sums[ends[1:]] - sums[ends[:-1]] + piece.column("rare_letters").to_numpy()
            lengths = piece.column("n_bytes").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("n_bytes"), pa.array(total),
                 pa.array(total / np.maximum(lengths, 1), mask=lengths == 0)],
                ["doc_id", "n_bytes", "log_probability", "mean_log_probability"])

    return encoded.mapInArrow(run, "doc_id long, n_bytes long, log_probability double, mean_log_probability double")


def train_and_score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's :func:`score` by a network trained on all of them."""
    network = fresh_network(docs, text_col)
    encoded = encode(docs, network.vocabulary, id_col, text_col)
    return score(encoded, train(network, encoded))
