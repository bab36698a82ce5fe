"""Fingerprints against the exact similarity of word counts."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import fingerprints


def _similarity(one, other):
    a, b = Counter(one.split()), Counter(other.split())
    return sum((a & b).values()) / sum((a | b).values())


@pytest.mark.parametrize("kept", [0.0, 0.2, 0.5, 0.8, 1.0])
def test_equal_samples_are_as_frequent_as_the_texts_are_alike(kept):
    rng, texts, exact = random.Random(11), [], []
    for pair in range(60):  # each with words of its own, so that errors are independent
        words = [f"{pair}-{int(rng.paretovariate(0.7))}" for _ in range(4000)]
        one = rng.choices(words, k=200)
        other = one[:int(kept * 200)] + rng.choices(words, k=200 - int(kept * 200))
        rng.shuffle(other)
        texts += [" ".join(one), " ".join(other)]
        exact.append(_similarity(*texts[-2:]))
    found = fingerprints.sample(pa.array(texts))
    share = (found[::2] == found[1::2]).mean(axis=1)
    errors = share - exact
    assert abs(errors.mean()) < 0.015 and abs(errors).max() < 0.2
    if kept == 1.0:
        assert (share == 1).all()


def test_a_text_has_the_same_fingerprint_in_any_company(monkeypatch):
    texts = ["a b b c", "a b b c " * 300, "x " * 20_000 + "y"]
    together = fingerprints.sample(pa.array(texts))
    monkeypatch.setattr(fingerprints, "WORDS_AT_ONCE", 2)
    monkeypatch.setattr(fingerprints, "ROWS_AT_ONCE", 1)
    assert [fingerprints.sample(pa.array([t]))[0].tolist() for t in texts] == together.tolist()


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "one", "one two", "long " * 50_000]
    docs = spark.createDataFrame([(n, t, t, "x") for n, t in enumerate(texts)],
                                 "doc_id long, text string, other string, score string").repartition(3)
    marked = fingerprints.with_fingerprints(docs, {"text": "mark", "other": "second"})
    assert marked.columns == ["doc_id", "score", "mark", "second"]
    got = {r.doc_id: bytes(r.mark) for r in marked.collect() if r.mark == r.second}
    assert len(got) == len(texts) and got[0] == got[1] == got[2] == bytes(256)
    assert got[3] == got[4] != got[5]
    alike = marked.select(fingerprints.likeness(F.col("mark"), F.col("second")).alias("s")).distinct().collect()
    assert [r.s for r in alike] == [1.0]
    assert fingerprints.with_fingerprints(docs.limit(0), {"text": "mark"}).count() == 0
