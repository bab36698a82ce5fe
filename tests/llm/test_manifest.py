"""Manifests and proofs against a plain tree built in lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm import merkle

ROWS = "doc_id long, lang string, text string, tree string, proof_of string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and for each node the digests before and after its own on every level."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, o in enumerate(own):
            begin = o // 8 * 8
            proofs[i].append(("".join(nodes[begin:o]), "".join(nodes[o + 1:begin + 8])))
            own[i] = o // 8
        nodes = [_hash(*nodes[n:n + 8]) for n in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _leaf(doc, text):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text)))


def _prove(spark, rows):
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], ROWS).repartition(3)
    return merkle.prove(docs.withColumn("leaf", merkle.record_digest(F.col("doc_id"), F.col("text"))))


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 64)
    sizes = {None: 9, "": 1, "de": 8, "en": 600, "é": 65}
    rows = [(n if n != 5 else None, lang, None if n % 7 == 0 else f"text {n} ü") for lang, size in sizes.items() for n in range(size)]
    rows += [(3, "en", "again"), (3, "en", "again")]
    want, tops = {}, []
    for lang in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted(((d is not None, d or 0, _leaf(d, t)) for d, g, t in rows if g == lang))
        top, proofs = _tree([leaf for *_, leaf in leaves])
        tops.append(top)
        want[lang] = leaves, top, proofs
    root, upper = _tree(tops)
    expected = sorted((leaf, top, root, p + above) for (leaves, top, proofs), above in zip(want.values(), upper)
                      for (*_, leaf), p in zip(leaves, proofs))
    proven = _prove(spark, rows)
    got = proven.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == expected
    assert all(r.folded == root for r in got) and {r.tree for r in got} == {"a"}


@pytest.mark.parametrize("rows", [[(1, "en", "only")], [(2, None, None)], []])
def test_a_lone_record_is_the_root(spark, rows):
    got = _prove(spark, rows).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in got] == [(_leaf(d, t),) * 3 + ([],) for d, _, t in rows]


def test_a_changed_record_fails(spark):
    proven = _prove(spark, [(n, "en", f"Text {n}") for n in range(20)])
    changed = merkle.record_digest(F.col("doc_id"), F.when(F.col("doc_id") == 4, "text 4").otherwise(F.col("text")))
    failed = proven.where(merkle.fold(changed, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in failed.collect()] == [4]
