"""Token ids of whole texts by the ``tokenizers`` library.

A tokenizer that drops white space splits a text into words before it looks at them, so
a text's ids are those of its blank-separated chunks in order.  Most chunks recur.  Each
task asks for the ids of a word once and joins what it remembers.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer's file, read once where the job is defined and sent to
    the tasks, so that executors need no copy.  ``folder`` defaults to the environment
    variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


LATIN_END = 0x250  # below it no letter combines with the one before


class ChunkMemory:
    """Remembers values of blank-separated chunks of text and of the words in them.

    ``learn`` computes the values of new words in bulk; a chunk's words' values are joined by
    ``joiner``.  A chunk's final ASCII punctuation is a word of its own, and case is
    ignored, so a new plain Latin chunk is made of two words in lower case.  Any other
    chunk, and any with a letter that begins a special token, is looked up whole.

    About twice ``limit`` of them are held at most: when the young half is full it becomes the
    old one, and words that come up again move back.  Words of over 100 letters are
    forgotten at once.
    """

    def __init__(self, learn: Callable[[list[str]], dict], joiner: str | bytes, special: list[str],
                 limit: int = 350_000) -> None:
        self._learn, self._joiner, self._limit = learn, joiner, limit
        self._young: dict = {}
        self._old: dict = {}
        # U+0130 is the one Latin letter here that lower case makes longer.
        latin = {chr(c) for c in range(0x21, LATIN_END)} - {"\u0130"} - {s[0] for s in special}
        some = lambda test: "[" + re.escape("".join(sorted(filter(test, latin)))) + "]"
        self._plain = re.compile(f"({some(bool)}*{some(str.isalnum)})"
                                 f"({some(lambda c: c in string.punctuation)}*)").fullmatch

    def of_chunks(self, chunks: list[str]) -> list:
        """The value of each chunk."""
        known = self._turn()
        passing = self._remember(set(chunks).difference(known))
        found = list(map(known.__getitem__, chunks))
        self._forget(passing)
        return found

    def _turn(self) -> dict:
        """The young half, new if the last one was full."""
        if len(self._young) > self._limit:
            self._old, self._young = self._young, {}
        self._young[""] = self._joiner[:0]
        return self._young

    def _remember(self, new: set[str]) -> set[str]:
        """Put chunks that the young half lacks into it; return words to forget after use."""
        known, old = self._young, self._old
        known.update({c: old[c] for c in new if c in old})
        whole, cut = [], []
        for chunk in new:
            if chunk not in known:
                if plain := self._plain(chunk):
                    stem, tail = plain.groups()
                    cut.append((chunk, stem.lower(), tail))
                else:
                    whole.append(chunk)
        words = {w for _, stem, tail in cut for w in (stem, tail)}.union(whole)
        words = [w for w in words if w not in known]
        known.update({w: old[w] for w in words if w in old})
        known.update(self._learn([w for w in words if w not in known]))
        joiner = self._joiner
        known.update({c: known[stem] + joiner + known[tail] if tail else known[stem] for c, stem, tail in cut})
        return {w for w in (*new, *words) if len(w) > 100}

    def _forget(self, words: set[str]) -> None:
        for w in words:
            del self._young[w]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str, compact: bool = False, words: int = 350_000) -> TextEncoder:
    """This Python worker's encoder; it outlives a task when Spark reuses the worker."""
    return TextEncoder(tokenizer, compact, words)


class TextEncoder:
    """Encodes texts to little-endian unsigned ids, special tokens not added.  They have 32
    bits, or 16 if ``compact`` and the vocabulary allows it; ``kind`` says which.  Remembering
    more ``words`` is faster and takes more memory."""

    def __init__(self, tokenizer: str, compact: bool = False, words: int = 350_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer)
        mark = spec["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self.kind = "<u2" if compact and max(vocabulary.values()) < 1 << 16 else "<u4"
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for t, i in vocabulary.items() if mark and t.endswith(mark)]] = True
        self._memory = ChunkMemory(self._ids, b"", [t["content"] for t in spec["added_tokens"]],
                                   limit=words)

    def _ids(self, words: list[str]) -> dict[str, bytes]:
        """Words of Latin letters are encoded many at a time: each ends with the one token
        of its ids that carries the word-end mark."""
        found = {}
        latin, others = [], []
        for w in words:
            (latin if w.isalpha() and max(w) < chr(LATIN_END) and "\u0130" not in w else others).append(w)
        for at in range(0, len(latin) if self._ends.any() else 0, 5_000):
            some = latin[at:at + 5_000]
            ids = np.array(self._tokenizer.encode(" ".join(some), add_special_tokens=False).ids, dtype=self.kind)
            ends = ((np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize).tolist()
            flat = ids.tobytes()
            found.update({w: flat[start:end] for w, start, end in zip(some, [0, *ends], ends)})
        others = others if self._ends.any() else words
        for at in range(0, len(others), 20_000):
            some = others[at:at + 20_000]
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found.update({w: array("H" if self.kind == "<u2" else "I", e.ids).tobytes() for w, e in zip(some, encoded)})
        return found

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text.  Arrow splits the texts, numbers their different chunks and
        strings the chunks' ids together; Python sees each different chunk once."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        for blank in "\n\t":
            column = pc.replace_substring(column, blank, " ")
        split = pc.split_pattern(column, " ")
        chunks = split.flatten().dictionary_encode()
        known = pa.array(self._memory.of_chunks(chunks.dictionary.to_pylist()), pa.large_binary())
        ids = known.take(chunks.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, dtype=np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(split) + 1)
        held = memoryview(data or b"")
        return [bytes(held[start:end]) for start, end in zip(bounds, bounds[1:])]
