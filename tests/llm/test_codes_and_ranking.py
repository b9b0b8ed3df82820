"""Vector codes, fingerprints and ranked search against direct computation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import fingerprints, ranked_search, vector_codes


def lloyd(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry in each round."""
    cut = np.array(vectors).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((cut[:, :, None] - books) ** 2).sum(3)
        code = away.argmin(2)
        for p in range(parts) if turn < rounds else ():
            for e in range(books.shape[1]):
                if (mine := cut[code[:, p] == e, p]).size:
                    books[p, e] = mine.sum(0) // len(mine)
    return code, away.min(2).sum(1), books


@pytest.mark.parametrize("entries", [7, 256])
def test_vector_codes_equal_a_full_scan_in_every_round(spark, entries):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32).round(2)
    vectors[40:600] = vectors[40]
    vectors[600:700] = 0
    odd = [(5000, None, 1), (5001, [1.0, None] * 6, 1), (5002, [math.nan] * 12, 1), (5003, [math.inf] * 12, 1), (5004, [], 1), (5005, [1.0] * 8, 1)]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int").repartition(6)
    codes, books = vector_codes.compress_vectors(frame.withColumnRenamed("code", "v"), keep=["vec_id", "v"], entries=entries)
    want, errors, entries_ = lloyd(np.floor(vectors.astype(float) * 1024).astype(np.int64), 4, entries, 4)
    assert (books.entries == entries_).all()
    found = {r.vec_id: (list(r.code), r.error, r.v) for r in codes.collect()}
    assert found == {i: (c, e, i % 3) for i, (c, e) in enumerate(zip(want.tolist(), errors.tolist(), strict=True))}
    decoded = books.decode(want) - (np.floor(vectors.astype(float) * 1024) + 0.5) / 1024
    assert ((decoded * 1024) ** 2).sum(1) == pytest.approx(errors)


def test_bounds_spare_most_scans():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 1, 4)) * 20 + rng.integers(0, 6, 2000)[:, None, None] * 3000
    history = np.floor(vectors[:6].transpose(1, 0, 2) * 0 + np.arange(6)[None, :, None] * 3000.0)[None]
    bounds = vector_codes.Bounds.unknown(2000, 1)
    assert bounds.update(vectors, history) == 2000
    away = history[-1] + 500
    assert bounds.update(vectors, np.concatenate([history, away[None]])) == 0
    # Back where they were: the way there and back counts as no way at all.
    assert bounds.update(vectors, np.concatenate([history, away[None], history])) == 0


def test_vector_codes_of_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    codes, books = vector_codes.compress_vectors(empty)
    assert codes.count() == 0 and books.entries.size == 0
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0, 4.0]), (2, [1.0, 2.0, 3.0, 4.0]), (None, [0.0] * 4)], "vec_id long, embedding array<float>")
    codes, _ = vector_codes.compress_vectors(few)
    assert sorted((r.vec_id or 0, r.code.hex(), r.error) for r in codes.collect()) == [(0, "02020202", 0), (2, "00000000", 0), (2, "00000000", 0)]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(few, parts=3)


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_some_mask_leaves_out_any_few_bits():
    rng = random.Random(3)
    for radius in range(1, 6):
        masks = fingerprints.covering_masks(radius)
        for _ in range(2000):
            bits = sum({1 << rng.randrange(64) for _ in range(radius)})
            assert any(not bits & m for m in masks)


@pytest.mark.parametrize("block", [1024, 8])
def test_fingerprint_components_equal_comparison_of_all_pairs(spark, docs, block, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    monkeypatch.setattr(fingerprints, "_SHINGLES", 1000)
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    near = []
    for _ in range(80):
        text = list(base)
        text[rng.randrange(300)] = "new"
        near.append(" ".join(text))
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(near)] + [(None, near[0]), (None, "of its own")], "doc_id long, text string")
    frame = docs.select("doc_id", "text").union(extra)
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in frame.collect()]
    root = {}
    for key, code in rows:
        if key is not None:
            root[code] = min(key, root.get(code, key))
    for _ in range(30):
        root = {a: min(root[b] for b in root if (a ^ b).bit_count() <= 4) for a in root}
    found = fingerprints.fingerprint_components(frame).collect()
    assert len({r.component_id for r in found}) < len(root) - 5
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == Counter((k, c, root.get(c)) for k, c in rows)


def test_fingerprints_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, fingerprint int")
    assert fingerprints.fingerprint_components(empty).count() == 0


def plain_ranking(docs, queries, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [(key, Counter(words(t))) for key, t in docs]
    texts = [(key, c) for key, c in texts if c]
    n, total, held = len(texts), sum(c.total() for _, c in texts), Counter(w for _, c in texts for w in c)
    asked, out = {}, {}
    for key, text in queries:
        asked.setdefault(key, set()).update(words(text))
    for item, terms in asked.items():
        scores = []
        for key, c in texts:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms if w in c)
            scores += [(-score, key)] if score else []
        out[item] = [(rank, key, -s) for rank, (s, key) in enumerate(sorted(scores)[:k], 1)]
    return {item: found for item, found in out.items() if found}


@pytest.mark.parametrize(("block", "places"), [(1024, 2048), (5, 16)])
def test_ranking_equals_scores_of_all_documents(spark, docs, block, places, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(ranked_search, "_TURN", 3)
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    queries = [(i, (t or "")[:200]) for i, t in texts[::4]] + [(0, texts[5][1]), (900, "nowhere"), (901, None), (902, "")]
    frame = spark.createDataFrame(queries, "item_id int, text string").withColumn("score", F.lit(1))
    found = {}
    for r in ranked_search.best_documents(docs, frame, 10, places=places).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert found == plain_ranking(texts, queries, 10)


def test_few_documents_are_scored():
    rng = np.random.default_rng(2)
    documents = np.sort(rng.zipf(1.3, (2000, 40)) % 3000, 1)
    queries = ranked_search.Queries(None, np.arange(3000, dtype=np.uint64), np.unique(documents[7]), np.array([0, len(np.unique(documents[7]))]))
    queries.ids = [0]
    corpus = ranked_search.Corpus.count(2000, 80_000, np.array([(documents == t).any(1).sum() for t in range(3000)]))
    best = ranked_search.Best(queries, corpus, 10, 2048)
    rows = [np.unique(d, return_counts=True) for d in documents]
    sizes = np.array([len(t) for t, _ in rows])
    terms, times = (np.concatenate(x) for x in zip(*rows, strict=True))
    best.look(np.arange(2000), np.concatenate([[0], np.cumsum(sizes)]), terms, corpus.impacts(times, np.full(2000, 40), sizes))
    assert best.found[0][1][0] == 7 and best.scored < 1000


def test_ranking_with_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    none = docs.where("false")
    queries = spark.createDataFrame([("x", "a"), (None, "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_search.best_documents(docs, queries).collect()] == [("x", 1, 1)]
    assert ranked_search.best_documents(none, queries).count() == 0
    assert ranked_search.best_documents(docs, queries.where("false")).count() == 0
