"""Finding license notices in texts by MinHash over windows of words.

For each notice a window a quarter longer than it slides over every text, word by word, so
a few inserted words don't push the notice's end out.  Windows and notices are sets of
five-word shingles.  A notice is retrieved where a window has the smallest value of one of
several hash functions in common with it.  Its shingles are then compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.license_texts import STANDARD
from marketlens.llm.texts import ids_and_texts, pieces

SHINGLE_WORDS = 5
BANDS = 10
ROWS = 1

# Short notices by which texts commonly state their license, and the standard wording.
NOTICES = STANDARD | {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files, to deal in the Software without restriction.",
}


def hit_probability(similarity: float, bands: int = BANDS, rows: int = ROWS) -> float:
    """How likely two sets of this Jaccard similarity have a band in common."""
    return 1 - (1 - similarity ** rows) ** bands


class Notice(NamedTuple):
    name: str
    shingles: np.ndarray  # distinct, in order
    times: list[int]      # how often the notice has each of them
    window: int           # the most shingles that a passage with this notice spans
    least: np.ndarray     # the smallest value of each hash function


def passages(at: list[int], which: list[int], notice: Notice, needed: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, distinct)``: separate passages with at least ``needed`` of a notice's
    shingles, where its shingle number ``which`` stands ``at`` these places."""
    held: Counter[int] = Counter()
    begin, last, inside = 0, 0, False
    for k, (place, shingle) in enumerate(zip(at, which)):
        if inside:
            if place - at[begin] < notice.window and held[shingle] < notice.times[shingle]:
                held[shingle] += 1
                last = place
                continue
            yield at[begin], last, len(held)
            held.clear()
            begin = k
        held[shingle] += 1
        while place - at[begin] >= notice.window or held[which[begin]] > notice.times[which[begin]]:
            held[which[begin]] -= 1
            if not held[which[begin]]:
                del held[which[begin]]
            begin += 1
        last, inside = place, len(held) >= needed
    if inside:
        yield at[begin], last, len(held)


class NoticeFinder:
    """Finds passages that hold at least ``containment`` of a notice's shingles."""

    def __init__(self, notices: dict[str, str], containment: float = 0.8, seed: int = 5) -> None:
        import xxhash
        self._hash = xxhash.xxh32_intdigest
        self._containment = containment
        self._known: dict[str, int] = {}
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
        self._shifts = rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)
        self._notices = []
        for name, text in sorted(notices.items()):
            every = self.shingles(np.array(self.words(text), dtype=np.uint32))
            if not len(every):
                raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
            distinct, times = np.unique(every, return_counts=True)
            least = np.array([self._values(distinct, i).min() for i in range(BANDS * ROWS)])
            self._notices.append(Notice(name, distinct, times.tolist(), len(every) + -(-len(every) // 4), least))
        self._longest = max((n.window for n in self._notices), default=1)

    def words(self, text: str) -> list[int]:
        """A hash of each word, case and punctuation ignored."""
        known = self._known
        if len(known) > 500_000:
            known.clear()
        words = re.findall(r"\w+", text.lower())
        for w in {w for w in words if w not in known}:
            known[w] = self._hash(w)
        return list(map(known.__getitem__, words))

    @staticmethod
    def shingles(words: np.ndarray) -> np.ndarray:
        """A hash of every five words in a row."""
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        out = np.zeros(n, dtype=np.uint32)
        for k in range(SHINGLE_WORDS):
            out = (out ^ words[k:k + n]) * np.uint32(0x9E3779B1)
            out ^= out >> np.uint32(15)
        return out

    def _values(self, shingles: np.ndarray, i: int) -> np.ndarray:
        """Hash function number ``i`` of every shingle."""
        values = shingles * self._factors[i] + self._shifts[i]
        return values ^ values >> np.uint32(16)

    def _retrieve(self, shingles: np.ndarray) -> np.ndarray:
        """For each notice, at which shingles a window starts that resembles it."""
        count = len(shingles) - self._longest + 1
        near = np.zeros((len(self._notices), count), dtype=bool)
        for i in range(BANDS * ROWS):
            least = [self._values(shingles, i)]  # over 1, 2, 4, ... shingles
            while 2 << len(least) - 1 <= self._longest:
                reach = 1 << len(least) - 1
                least.append(np.minimum(least[-1][:-reach], least[-1][reach:]))
            for row, notice in zip(near, self._notices):
                level = notice.window.bit_length() - 1
                rest = notice.window - (1 << level)
                row |= np.minimum(least[level][:count], least[level][rest:rest + count]) == notice.least[i]
        return near

    def find(self, texts: list[str]) -> list[tuple[int, str, int, float]]:
        """``(text, notice, first word, containment)`` of every place that holds a notice.  Where
        several notices fit the same words, the one with the most shingles there is named."""
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            words += self.words(text)
            words.append(0)  # no shingle of a notice reaches over a text's end
        shingles = self.shingles(np.array(words + [0] * (self._longest + SHINGLE_WORDS), dtype=np.uint32))
        begins, found = np.array(starts, dtype=np.int64), []
        for notice, near in zip(self._notices, self._retrieve(shingles)):
            windows = np.flatnonzero(near)
            if not len(windows):
                continue
            edges = np.zeros(len(shingles) + 1, dtype=np.int32)
            edges[windows] += 1
            edges[windows + notice.window] -= 1
            at = np.flatnonzero(np.cumsum(edges[:-1]))
            which = np.minimum(np.searchsorted(notice.shingles, shingles[at]), len(notice.shingles) - 1)
            own = notice.shingles[which] == shingles[at]
            at, which = at[own], which[own]
            size = len(notice.shingles)
            needed = next(n for n in range(1, size + 1) if n / size >= self._containment or n == size)
            # Texts stand apart by more than a window, so no passage spans two.
            apart = (np.searchsorted(begins, at, side="right") - 1) * notice.window
            spread = at + apart
            if len(at) < needed or (spread[needed - 1:] - spread[:len(at) - needed + 1]).min() >= notice.window:
                continue
            back = dict(zip(spread.tolist(), at.tolist()))
            found += [(-n, -n / size, notice.name, back[first], back[last] + SHINGLE_WORDS)
                      for first, last, n in passages(spread.tolist(), which.tolist(), notice, needed)]
        taken, out = np.zeros(len(words), dtype=bool), []
        for _, share, name, first, end in sorted(found):
            if 2 * np.count_nonzero(taken[first:end]) <= end - first:
                taken[first:end] = True
                text = int(np.searchsorted(begins, first, side="right")) - 1
                out.append((text, name, first - starts[text], -share))
        return sorted(out, key=lambda hit: (hit[0], hit[2]))


def scan(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.8,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, license, first_word, containment)``: a row for each place in a whole text
    that holds at least ``containment`` of a notice's five-word shingles.

    ``first_word`` counts the text's words from 0.  Words that fit several notices count for
    the one with the most shingles there.  Texts shorter than a notice, null and empty
    texts hold none; repeated rows give repeated results.  Notices of under five words
    are refused.
    """
    wanted = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(wanted, containment)
        for piece in pieces(batches):
            ids = piece.column("doc_id").to_pylist()
            rows = [(ids[text], *hit) for text, *hit in finder.find(piece.column("text").to_pylist())]
            doc, name, word, share = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(name, pa.string()), pa.array(word, pa.int64()),
                 pa.array(share, pa.float64())], ["doc_id", "license", "first_word", "containment"])

    return ids_and_texts(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, license string, first_word long, containment double")
