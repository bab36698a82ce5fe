"""Each operator against a brute-force version or an exact round trip on small made-up rows,
odd ones included: nulls, empty and very long texts, ties, repeats, empty tables, and
extra columns whose names the operators use themselves."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import (bpe, components, exact_dedup, language_model, licenses, near_dedup, neighbors, packing,
                            quality, sharding, token_files, token_ids)

DOCS = "doc_id long, text string, score double, bucket_0 string, keep_id long"
TEXTS = ["", None, "one two three four", "one two three four", "one two three four five", "ONE two  three\tfour",
         "Straße, déjà vu! it's 42 <|endoftext|> x", "J̌ İ ΑΣ ½ 日本 🎉\x1c end", "a" * 5000, "the cat " * 9000,
         "one two three four"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "x", 7) for i, t in enumerate(TEXTS)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_str(token_ids.tokenizer_file())


def _ids(library, end=()):
    return [[*library.encode(t or "", add_special_tokens=False).ids, *end] for t in TEXTS]


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_exact_copies(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.mark_exact_copies(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        same = [k for k, u in enumerate(TEXTS) if (u or "") == (t or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    left = exact_dedup.drop_exact_copies(docs)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} == {i for i in got if got[i].kept}
    assert exact_dedup.mark_exact_copies(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_exact_copies_of_repeated_and_unnamed_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_exact_copies(rows).collect()) == [(0, "b"), (1, "a")]


def test_a_full_filter_only_groups_more_rows(docs, monkeypatch):
    want = sorted(exact_dedup.mark_exact_copies(docs).collect())
    monkeypatch.setattr(exact_dedup, "filter_bits", lambda rows: 2)
    assert sorted(exact_dedup.mark_exact_copies(docs).collect()) == want


def _simhash(text, words=3):
    import xxhash
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + words]), 42) for i in range(max(1, len(w) - words + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_copies_match_brute_force(spark, docs, empty):
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    base = [[rnd.choice(vocabulary) for _ in range(300)] for _ in range(6)]
    texts = list(TEXTS)
    for _ in range(60):
        words = list(rnd.choice(base))
        words[rnd.randrange(300)] = "other"
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = [_simhash(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[k] for k in range(len(texts)) if (prints[i] ^ prints[k]).bit_count() <= 2)
                 for i in range(len(texts))]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(rows).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == label
    left = near_dedup.drop_near_duplicates(docs)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} == {i for i in range(len(TEXTS)) if label[i] == i}
    assert near_dedup.near_duplicates(empty).count() == near_dedup.drop_near_duplicates(empty).count() == 0


def test_lists_are_joined_like_all_pairs():
    rnd = random.Random(5)
    for _ in range(40):
        n = rnd.randrange(1, 200)
        lists = np.sort(np.array([rnd.randrange(rnd.choice([1, 4, 50])) for _ in range(n)]))
        base = [rnd.getrandbits(64) for _ in range(4)]
        values = np.array([rnd.choice(base) ^ (1 << rnd.randrange(64)) for _ in range(n)], dtype=np.uint64)
        got = near_dedup.linked_in_lists(lists, values, 2)
        near = (lists[:, None] == lists) & (np.bitwise_count(values[:, None] ^ values) <= 2)
        label = np.arange(n)
        for _ in range(n):
            label = np.where(near, label, n).min(axis=1)
        assert len(set(zip(got.tolist(), label.tolist()))) == len(set(label.tolist())) == len(set(got.tolist()))


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(path).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_subwords_equal_the_library(docs, empty, library):
    got = {r.doc_id: r for r in bpe.digests(docs, token_ids.tokenizer_file()).collect()}
    for i, ids in enumerate(_ids(library)):
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.digests(empty, token_ids.tokenizer_file()).count() == 0


def test_encoders_equal_the_library_on_random_text(library):
    rnd = random.Random(6)
    letters = [*"aabcdeinorst", "É", "'s", "'S", "<|endoftext|>", "<|", "|>", "̌", "İ", "Σ", ".", ",", "1", "½", "\n",
               " ", "\t", "\x1c", "日", "̸", "€", "_", "\r", "🎉"]
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(15))) for _ in range(5000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    trie = bpe.codec(token_ids.tokenizer_file())
    runs, which, ends = trie.encode(pa.array(texts))
    for values, wanted in ((runs, [" ".join(map(str, ids)) for ids in want]),
                           (trie.decode(runs), [library.decode(ids, skip_special_tokens=False) for ids in want])):
        joined = [" ".join(filter(None, (values[n] for n in which[a:b]))) for a, b in zip(ends, ends[1:])]
        assert joined == wanted
        assert bpe.joined_sha256(values, which, ends) == [hashlib.sha256(t.encode()).hexdigest() for t in wanted]
    for compact, kind in ((False, "<u4"), (True, "<u2")):
        got = token_ids.encoder(token_ids.tokenizer_file(), compact).encode(texts)
        assert got == [np.array(ids, dtype=kind).tobytes() for ids in want]


def test_packing_places_every_piece_once(docs, empty, library):
    rows = packing.pack(docs, token_ids.tokenizer_file(), capacity=64, group_pieces=50).collect()
    want = {(i, n): (at, len(ids[at:at + 64]), _crc(ids[at:at + 64])) for i, ids in enumerate(_ids(library, [1]))
            for n, at in enumerate(range(0, len(ids), 64))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) == math.ceil(sum(r.length for r in rows) / 64)
    assert packing.pack(empty, token_ids.tokenizer_file()).count() == 0


def test_local_search_empties_bins_that_best_fit_leaves():
    size = [4, 4, 3, 3, 3, 3]  # best fit: 4+4, 3+3+3, 3
    bins = packing.empty_bins(packing.best_fit(size, 10), size, 10)
    assert [sum(size[i] for i in b) for b in bins] == [10, 10] and sorted(sum(bins, [])) == list(range(6))
    assert len(packing.best_fit([4, 4, 3, 3, 3, 3], 10)) == 3


def test_local_search_goes_on_while_an_exchange_helps():
    rnd = random.Random(12)
    size = [rnd.randrange(1000, 1700) for _ in range(1500)]  # three fit into a bin at best
    bins = packing.empty_bins(packing.best_fit(size, 4096), size, 4096)
    assert sorted(sum(bins, [])) == list(range(1500)) and max(sum(size[i] for i in b) for b in bins) <= 4096
    assert len(bins) <= 510


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rnd = random.Random(8)
    for top in (1, 7, 49_408, 70_000):
        plain = np.array([rnd.choice([0, top, rnd.randrange(top + 1)]) for _ in range(1500)])
        matrix = token_files.WaveletMatrix.build(plain)
        assert (matrix.numbers() == plain).all()
        for at in range(0, 1500, 61):
            value = int(plain[at])
            assert matrix[at] == value and matrix.count(value, at) == (plain[:at] == value).sum()
            assert matrix.find(value, matrix.count(value, at)) == at
    assert token_files.WaveletMatrix.build(plain[:0]).numbers().tolist() == []


def test_token_files_round_trip(spark, docs, empty, library, tmp_path):
    for n, shard_tokens in enumerate((50, 1_000_000)):
        token_files.write_token_shards(docs, f"{tmp_path}/{n}", token_ids.tokenizer_file(), shard_tokens=shard_tokens)
        got = {r.doc_id: r for r in token_files.read_token_shards(spark, f"{tmp_path}/{n}").collect()}
        start = 0
        for i, ids in enumerate(_ids(library, [1])):
            assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), _crc(ids))
            start += len(ids)
    token_files.write_token_shards(empty, f"{tmp_path}/none", token_ids.tokenizer_file())
    assert token_files.read_token_shards(spark, f"{tmp_path}/none").count() == 0


def test_shards_share_evenly_and_keep_their_slots(docs, empty, spark, tmp_path):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    shares = np.bincount(table)
    assert shares.max() - shares.min() <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.25 * 1009
    rows = sharding.assign_shards(docs, names).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS))) and {r.shard for r in rows} <= set(names)
    assert sharding.assign_shards(empty, names).count() == 0
    sharding.write_shards(docs, f"{tmp_path}/shards", names)
    back = spark.read.parquet(f"{tmp_path}/shards").select("document.doc_id", "shard")
    assert sorted(back.collect()) == sorted((r.doc_id, r.shard) for r in rows)
    with pytest.raises(ValueError):
        sharding.fill_table(["a", "a"], 7)
    with pytest.raises(ValueError):
        sharding.fill_table(["a"], 8)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[100:160] = vectors[100]  # ties
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0]), (None, [1.0] * 12)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                 "vec_id long, embedding array<double>")
    got = {}
    for r in neighbors.nearest(rows, rows.where("vec_id % 20 = 0"), k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    assert set(got) == set(range(0, 600, 20))
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(12))) if i != q][:5]
        hits += len(set(best) & {i for i, _ in found.values()})
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found.values()) and sorted(found) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * len(got)
    few = rows.where("vec_id < 3")
    assert neighbors.nearest(few, few, k=5).count() == 6
    assert neighbors.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_neighbours_from_many_blocks_and_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 150)
    monkeypatch.setattr(neighbors, "QUERY_ROWS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16)) * 4
    vectors = centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16)) * 0.3
    vectors[700:1000] = vectors[700]  # more equal vectors than a block holds
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbors.nearest(rows, rows.where("vec_id % 10 = 0"), k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.score
    assert set(got) == set(range(0, 1500, 10)) and all(sorted(found) == list(range(1, 11)) for found in got.values())
    hits = 0
    for q, found in got.items():
        least = np.sort(np.delete(vectors @ vectors[q], q))[-10]
        hits += sum(score >= least - 1e-9 for score in found.values())
    assert hits >= 0.9 * 10 * len(got)


def test_a_longer_vector_does_not_displace_the_others(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(9, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbors.nearest(vectors, vectors.where("vec_id = 1"), k=2).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == [4, 3]


def test_license_notices(spark, docs, empty):
    filler = "many other words stand here before and after "
    grant = licenses.NOTICES["MIT-grant"]
    texts = [filler + "released under the mit license " + filler, filler * 30 + grant + filler * 30,
             grant.replace("Software without", "Sofware without"), filler, None, "under the MIT License",
             filler + licenses.NOTICES["GPL-3.0"] + filler + licenses.NOTICES["GPL-3.0"]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license, r.first_word) for r in licenses.scan(rows).collect())
    assert got == [(0, "MIT", 8), (1, "MIT-grant", 240), (2, "MIT-grant", 0), (6, "GPL-3.0", 8), (6, "GPL-3.0", 28)]
    assert licenses.scan(docs).count() == licenses.scan(empty).count() == 0
    # A window as long as a notice that holds 0.8 of its shingles has this similarity.
    assert licenses.hit_probability(0.8 / 1.2) > 0.9999


def test_standard_license_wording_with_small_changes(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction")
    header = licenses.NOTICES["GPL-3.0-or-later-header"]
    bsd = licenses.NOTICES["BSD-3-Clause-text"].replace("the copyright holder nor", "Example University nor")
    mpl = licenses.NOTICES["MPL-2.0-header"]
    texts = [grant, "Copyright 2020 A. Writer. " + licenses.NOTICES["MIT-text"], header, bsd,
             header.replace("General", "Affero General"), mpl + mpl, grant[:90], "", grant[90:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.license, r.first_word) for r in licenses.scan(rows).collect())
    assert got == [(0, "MIT-grant", 0), (1, "MIT-text", 4), (2, "GPL-3.0-or-later-header", 0),
                   (3, "BSD-3-Clause-text", 0), (4, "AGPL-3.0-or-later-header", 0), (5, "MPL-2.0-header", 0),
                   (5, "MPL-2.0-header", len(re.findall(r"\w+", mpl)))]


def test_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    net = quality.fit(docs, labels.where("doc_id % 4 != 0"))
    found = quality.score(docs, net).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good = [r.score >= 0.3 for r in found if r.quality == 1]
    junk = [r.score < 0.3 for r in found if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(junk) >= 0.7 * len(junk)


def test_quality_learns_from_the_texts_after_a_very_long_one(spark):
    # Made-up texts; the long one is first in the order of the sample.
    ids = [r.id for r in spark.range(40).selectExpr("id", "xxhash64(id) AS place").orderBy("place").collect()]
    texts = {i: "good text" if i % 2 else "*** junk ***" for i in ids} | {ids[0]: "long " * 1000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    net = quality.fit(docs, labels, sample_bytes=4000)
    assert net.score(b"good text") > 0.5 > net.score(b"*** junk ***")


def test_quality_of_odd_rows(docs, empty):
    net = quality.train([b"good text", b"*** junk ***"] * 20, np.array([1, 0] * 20))
    scores = {r.doc_id: r.score for r in quality.score(docs, net).collect()}
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    assert net.score(b"good text") > 0.5 > net.score(b"*** junk ***")
    assert net.score(b"good text " * 40_000 + b"*** junk ***") < net.score(b"good text " * 40_000)
    kept = quality.keep_good(docs, net, 0.0)
    assert kept.schema == docs.schema and kept.count() == len(TEXTS)
    assert quality.score(empty, net).count() == quality.keep_good(empty, net).count() == 0
    only = quality.train([b"a", b"b"], np.array([1, 1]))
    assert only.score(b"c") == pytest.approx(0.75)


def _trained(corpus):
    net = language_model.fresh_network(corpus)
    return language_model.train(net, language_model.encode(corpus, net.vocabulary))


def _likelihoods(docs, net):
    return {r.doc_id: r for r in language_model.score(language_model.encode(docs, net.vocabulary), net).collect()}


def test_likelihood_prefers_text_like_the_corpus(spark, docs, empty):
    rnd = random.Random(10)
    words = ["the", "quick", "brown", "fox", "jumps", "over", "lazy", "dogs"]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(60))) for i in range(300)]
    net = _trained(spark.createDataFrame(rows, "doc_id long, text string"))
    mixed = "".join(rnd.sample(rows[0][1], len(rows[0][1])))
    test = spark.createDataFrame([(0, rows[0][1]), (1, mixed), (2, ""), (3, None), (4, "é")], "doc_id long, text string")
    got = _likelihoods(test, net)
    assert got[0].mean_log_probability > got[1].mean_log_probability + 1
    assert got[0].mean_log_probability > -2  # single bytes alone give about -2.9
    assert got[2].log_probability == got[3].log_probability == 0 and got[2].mean_log_probability is None
    assert got[4].n_bytes == 2
    assert language_model.train_and_score(docs).count() == len(TEXTS)
    assert language_model.train_and_score(empty).count() == 0


def test_likelihood_falls_when_words_change_places(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_TOKENS", 3_000)  # so that several networks are averaged, in stages
    monkeypatch.setattr(language_model, "AVERAGED", 2)
    rnd = random.Random(11)
    rows = [(i, " ".join(f"{rnd.choice(['the', 'a'])} {rnd.choice(['old', 'red', 'big'])} {rnd.choice(['dog', 'cat'])} "
                         f"{rnd.choice(['sees', 'hears'])} some {rnd.choice(['birds', 'boats'])}" for _ in range(20)))
            for i in range(300)]
    net = _trained(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    words = rows[0][1].split()
    test = [rows[0], (1, " ".join(rnd.sample(words, len(words))))]
    got = _likelihoods(spark.createDataFrame(test, "doc_id long, text string"), net)
    assert got[0].mean_log_probability > got[1].mean_log_probability + 0.3


def test_log_probabilities_equal_a_plain_loop_and_sum_to_one():
    rng = np.random.default_rng(4)
    vocabulary = language_model.Vocabulary([f" w{n}" for n in range(3000)], np.ones(257))
    counts = rng.integers(1, 50, len(vocabulary)).astype(float)
    net = language_model.WordNetwork.fresh(vocabulary, counts)
    w, branch = net.weights, language_model.BRANCH
    tokens = np.arange(len(vocabulary), dtype=np.uint16)
    near = rng.integers(0, len(vocabulary), 6).astype(np.uint16)
    got = net.log_probabilities(np.repeat(near[:, None], len(tokens), axis=1), tokens)
    hidden = [math.tanh(w["bias"][h] + sum(w["tokens"][n][h] * w["places"][k][h] for k, n in enumerate(near)))
              for h in range(language_model.HIDDEN)]

    def chances(weights, bias):
        each = [math.exp(bias[b] + sum(x * weights[h][b] for h, x in enumerate(hidden))) for b in range(branch)]
        return [e / sum(each) for e in each]

    first = chances(w["first"], w["first_bias"])
    for t in (0, 1, 41, 1600, 2999):
        group = [u for u in range(len(vocabulary)) if u % language_model.GROUPS == t % language_model.GROUPS]
        share = max(counts[t], 0.1) / sum(max(counts[u], 0.1) for u in group)
        second = chances(w["second"][t % branch], w["second_bias"][t % branch])
        assert got[t] == pytest.approx(math.log(first[t % branch] * second[t // branch % branch] * share), abs=1e-4)
    assert np.exp(got).sum() == pytest.approx(1, abs=1e-4)


def test_windows_of_tokens():
    letters = np.arange(257.0)
    vocabulary = language_model.Vocabulary([" one", " two", ","], letters)
    encoded, rare = vocabulary.encode(pa.array(["one, two é", "", "one", "x\ny"]))
    assert [t.tolist() for t in encoded] == [[2, 4, 3, 1], [], [2], [1, 1, 1]]
    chance = np.log((letters + 1) / (letters + 1).sum())
    sliced = vocabulary.encode(pa.array(["é" * 9, "one, two é", ""]).slice(1))
    assert [t.tolist() for t in sliced[0]] == [[2, 4, 3, 1], []] and sliced[1].tolist() == rare[:2].tolist()
    assert rare[0] == pytest.approx(chance[[*" é".encode(), 256]].sum()) and rare[2] == 0
    around, tokens = language_model.windows([encoded[0], encoded[2]])
    assert tokens.tolist() == [2, 4, 3, 1, 2]
    assert around.T.tolist() == [[0, 0, 0, 4, 3, 1], [0, 0, 2, 3, 1, 0], [0, 2, 4, 1, 0, 0], [2, 4, 3, 0, 0, 0], [0] * 6]
