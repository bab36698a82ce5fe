"""Byte-pair encoding of whole texts by a trie of their distinct words.

Greedy merging has a useful property: a sequence of tokens is a word's encoding exactly
if every two neighbours stay apart when merged on their own.  So the encoding of a
prefix extends that of a shorter prefix, and one number, the last token, tells it all.
New words are inserted into a trie and walked depth first; each shared prefix is solved
once, from the states on the path above it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.texts import ids_and_texts, pieces
from marketlens.llm.token_ids import ChunkMemory


@functools.lru_cache(maxsize=2)
def codec(tokenizer: str) -> TrieCodec:
    """This Python worker's codec; it outlives a task when Spark reuses the worker."""
    return TrieCodec(tokenizer)


class TrieCodec:
    """Encodes and decodes with the merges of a ``tokenizers`` file of a word-end BPE.

    Normalising and splitting into words follow the file; both are asked of the library
    once per distinct chunk of text.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        spec = json.loads(tokenizer)
        library = Tokenizer.from_str(tokenizer)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._end = spec["model"]["end_of_word_suffix"]
        self._ids: dict[str, int] = spec["model"]["vocab"]
        self._token_text = {str(i): t for t, i in [*self._ids.items(), *self._special.items()]}
        self._rank: dict[tuple[str, str], int] = {}
        self._halves: dict[str, tuple[str, str]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self._rank[left, right] = rank
            self._halves.setdefault(left + right, (left, right))
        lengths: dict[str, set[int]] = {}
        for token in self._ids:
            letters = token.removesuffix(self._end)
            lengths.setdefault(letters[-2:] + token[len(letters):], set()).add(len(letters))
        self._lengths = {tail: sorted(ns) for tail, ns in lengths.items()}
        self._apart = functools.lru_cache(maxsize=300_000)(self._stay_apart)
        self._memory = ChunkMemory(self._learn, " ", list(self._special))
        self._texts = {"": ""}

    def _spine(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stand at one edge of ``token`` while it is being merged, each
        with the rank of the merge that absorbs it."""
        found, until = [(token, float("inf"))], float("inf")
        while token in self._halves:
            until = self._rank[self._halves[token]]
            token = self._halves[token][side]
            found.append((token, until))
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left`` and ``right`` side by side leaves the border alone: no
        pair across it may come up before a merge within either token takes one of its
        halves away.  Of equal ranks the leftmost pair merges first."""
        ranks = self._rank
        begins = self._spine(right, 0)
        for a, a_until in self._spine(left, 1):
            for b, b_until in begins:
                rank = ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _last_token(self, text: str, end: str, path: list[str]) -> str:
        """The last token of ``text + end``; ``path[n]`` is that of the first ``n`` letters."""
        for n in self._lengths.get(text[-2:] + end, ()) if len(text) > 1 else ():
            rest = len(text) - n
            if rest >= 0 and (token := text[rest:] + end) in self._ids and (
                    not rest or self._apart(path[rest], token)):
                return token
        return text[-1] + end

    def _encode_words(self, words: set[str]) -> dict[str, str]:
        """The ids of ``words``, which are given in byte letters."""
        found: dict[str, str] = {}
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word[:-1]:
                node = node.setdefault(letter, {})
            node[self._end + word[-1]] = None  # a last letter is a symbol of its own
        path = [""]
        todo = [("", iter(trie.items()))]
        while todo:
            prefix, branches = todo[-1]
            for symbol, below in branches:
                if below is None:
                    word = prefix + symbol[len(self._end):]
                    token = self._last_token(word, self._end, path)
                    ids = [self._ids[token]]
                    at = len(word) - len(token) + len(self._end)
                    while at:
                        ids.append(self._ids[path[at]])
                        at -= len(path[at])
                    found[word] = " ".join(map(str, reversed(ids)))
                else:
                    path.append(self._last_token(prefix + symbol, "", path))
                    todo.append((prefix + symbol, iter(below.items())))
                    break
            else:
                todo.pop()
                path.pop()
        return found

    def _pieces(self, chunk: str) -> list[str | int]:
        """The words of a chunk, and the ids of special tokens that it spells out."""
        for special, i in self._special.items():
            if special in chunk:
                before, _, after = chunk.partition(special)
                return [*self._pieces(before), i, *self._pieces(after)]
        return [w for w, _ in self._split(self._normalize(chunk))] if chunk else []

    def _learn(self, words: list[str]) -> dict[str, str]:
        """The ids of each chunk of text, in decimal and joined by blanks."""
        pieces_of = {w: self._pieces(w) for w in words}
        known = self._encode_words({p for ps in pieces_of.values() for p in ps if isinstance(p, str)})
        return {w: " ".join([str(p) if isinstance(p, int) else known[p] for p in ps]) for w, ps in pieces_of.items()}

    def encode(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The ids of the texts' different chunks, in decimal and joined by blanks; for each chunk
        of all texts in order which of them it has; and where each text's chunks end, after a 0."""
        for blank in "\n\t":
            texts = pc.replace_substring(texts, blank, " ")
        split = pc.split_pattern(texts, " ")
        chunks = split.flatten().dictionary_encode()
        return self._memory.of_chunks(chunks.dictionary.to_pylist()), chunks.indices.to_numpy(), split.offsets.to_numpy()

    def decode(self, runs: list[str]) -> list[str]:
        """The text that each run of ids stands for: the tokens as the vocabulary writes them,
        joined by blanks, which is how the library decodes for a file without a decoder."""
        if len(self._texts) > 500_000:
            self._texts = {"": ""}
        tokens, known = self._token_text, self._texts
        for run in set(runs).difference(known):
            known[run] = " ".join([tokens[i] for i in run.split(" ")])
        return [known[run] for run in runs]


def joined_sha256(runs: list[str], which: np.ndarray, ends: np.ndarray) -> list[str]:
    """SHA-256 of each text that :meth:`TrieCodec.encode` split, put together from ``runs`` with a
    blank between any two that are not empty."""
    if not len(which):
        return [hashlib.sha256().hexdigest()] * (len(ends) - 1)
    spaced = pa.array([r and r + " " for r in runs], pa.large_string())
    _, offsets, data = spaced.take(pa.array(which)).buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[ends].tolist()
    held = memoryview(data or b"")
    return [hashlib.sha256(held[a:max(a, b - 1)]).hexdigest() for a, b in zip(bounds, bounds[1:])]


def digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every row's whole text; return ``(doc_id, n_tokens, ids_sha256,
    decoded_sha256)``: the number of ids, and SHA-256 in lower-case hex of the decimal ids
    joined by blanks and of the decoded text.  Null and empty texts have no ids.  Repeated rows
    stay, long texts are read whole, and an empty table gives an empty result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer)
        for piece in pieces(batches):
            runs, which, ends = bpe.encode(piece.column("text"))
            ids = np.array([r.count(" ") + 1 if r else 0 for r in runs])
            total = np.r_[0, np.cumsum(ids[which])][ends]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(total), pa.int64()), pa.array(joined_sha256(runs, which, ends)),
                 pa.array(joined_sha256(bpe.decode(runs), which, ends))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return ids_and_texts(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
