"""Near duplicates, components and vector search against direct comparison; classifiers on held-out rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import components, language_id, near_duplicates, nearest_vectors, quality


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def copies(spark):
    """A large group of near copies, exact copies and unrelated texts, made up for these tests."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base, rows = [word() for _ in range(100)], []
    for _ in range(150):
        text = list(base)
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(100)] = word()
        rows.append(" ".join(text))
    rows += [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(100)]
    rows += [rows[200].upper(), "a b", "a b", None, "", "..."]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4).cache()


def test_near_duplicates_equal_comparison_of_all_pairs(copies, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    sets = {r.doc_id: shingles(r.text) for r in copies.collect()}
    texts = {}
    for key in sorted(sets, reverse=True):
        texts[sets[key] or key] = key
    linked = {k: set() for k in texts.values()}
    for a in linked:
        for b in linked:
            common = len(sets[a] & sets[b])
            if a != b and common and common >= 0.8 * len(sets[a] | sets[b]):
                linked[a].add(b)
    root = {k: k for k in linked}
    for _ in range(20):
        root = {k: min([root[k], *(root[j] for j in linked[k])]) for k in root}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(copies).collect()}
    assert set(found) == set(sets)
    for key, row in found.items():
        text = texts[sets[key] or key]
        assert (row.text_id, row.class_id, row.n_links) == (text, root[text], len(linked[text])), key
    kept = near_duplicates.drop_near_duplicates(copies)
    assert {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.class_id == k}


def test_near_copies_in_scripts_without_spaces(spark):
    # Random characters made up for the test, and copies of them with one character changed.
    rng = random.Random(9)
    rows = []
    for first, last in [(0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x20000, 0x2A6DF)]:
        text = "".join(chr(rng.randint(first, last)) for _ in range(120))
        rows += [text, text[:60] + chr(first) + text[61:]]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {k: k - k % 2 for k in range(8)}


def test_prefixes_are_shortened_to_the_target_recall():
    assert near_duplicates.prefix_depth(0.8, 0.999) == 6
    assert near_duplicates.prefix_depth(0.95, 0.99) > near_duplicates.prefix_depth(0.7, 0.99)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(300, 301), (301, 302), (302, 300), (5, 5)]
    rng.shuffle(edges)
    got = dict(map(tuple, components.components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {k: 100 for k in range(101, 141)} | {k: 7 for k in range(200, 260)} | {301: 300, 302: 300}
    assert components.components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("block", [4096, 7])
def test_highest_products_equal_a_full_search(spark, block, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD", 200)
    monkeypatch.setattr(nearest_vectors, "LEAF", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(1).tolist()
    vectors[50:300] = [vectors[50]] * 250
    rows = list(enumerate(vectors)) + [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1100, [2.0, 1.0]), (1101, [3.0, 1.0])]
    got = {}
    found = nearest_vectors.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 50 == 0, query_block=block)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(np.array(np.array(v, np.float32), float) * 1024).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    want = {}
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
            want[q] = [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert got == want


def test_language_of_held_out_texts(spark):
    # Two made-up languages with letters of their own frequency.
    rng = random.Random(4)
    make = lambda syllables, n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    kinds = {"xx": ["ba", "ko", "ti", "nu"], "yy": ["sch", "ö", "er", "tz"]}
    rows = [(i, make(kinds[lang], 40), lang) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    frame = spark.createDataFrame(rows + [(900, "zz", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_languages(frame.where("doc_id < 100 or doc_id = 900"))
    assert set(profiles) == {"xx", "yy"}
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 ?!"), (1003, "ba"), (1004, make(kinds["yy"], 300_000))], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify_language(frame.select("doc_id", "text").union(odd), profiles).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003, 1004)] == ["und", "und", "und", "xx", "yy"]
    assert found[1000].score == 0
    assert language_id.keep_languages(odd, profiles, 0.0).count() == 2
    assert {r.lang_pred for r in language_id.identify_language(odd, {}).collect()} == {"und"}


def test_texts_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ?!", None), (3, None, None)], "doc_id long, text string, lang string")
    kept = language_id.keep_languages(docs, language_id.learn_languages(docs))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_corpus_keeps_short_texts_and_drops_languages_not_learned(spark):
    # Made-up texts of syllables; the last one shares no letter with the labelled ones.
    rng = random.Random(8)
    make = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))
    rows = [(i, make(["ba", "ko", "ti", "nu"]), "xx") for i in range(50)] + [(50, "Zgw.", None), (51, make(["же", "щу", "ды"]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(51))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    words = lambda n: [("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))) for _ in range(n)]
    rows = []
    for i in range(600):
        text = words(rng.randint(1, 200))
        rows.append((i, " ".join(text if i % 3 else [w + rng.choice(["$$$", "!!"]) for w in text]), int(i % 3 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(quality.training_examples(frame.select("doc_id", "text"), frame.where("doc_id < 400").select("doc_id", "label")))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "ok " * 200_000)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality.score_quality(frame.select("doc_id", "text").union(odd), model).collect()}
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in rows[400:]]) > 0.97
    assert found[1000] == found[1001] and all(0 <= s <= 1 for s in found.values())
    assert quality.train([]).score(np.zeros(0, np.uint8), np.array([0, 0])).tolist() == [0.5]


def test_quality_learns_from_whole_texts(spark, monkeypatch):
    text = " ".join(map(str, range(5000)))
    docs = spark.createDataFrame([(i, text[i:]) for i in range(200)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as label")
    examples = quality.training_examples(docs, labels)
    assert ["".join(c[: quality.CHUNK].decode() for c in chunks) for _, chunks in examples] == [text[i:] for i in range(200)]
    monkeypatch.setattr(quality, "TRAINING_BYTES", 100 * len(text))
    assert 60 < len(quality.training_examples(docs, labels)) < 140
