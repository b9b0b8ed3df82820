"""Removal of repeated bytes, shared lines and benchmark passages against direct versions."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import decontamination, line_dedup, repeated_bytes
from touchline.llm.run_length_index import RunLengthIndex


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def expected_bytes(rows, length):
    seen, out = set(), {}
    for key in sorted(rows):
        raw = (rows[key] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            window = raw[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        out[key] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("length", [100, 40])
def test_repeated_bytes_equal_a_search_of_every_window(docs, length, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 1 << 13)
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", 1 << 14)
    found = repeated_bytes.remove_repeated_bytes(docs, length)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert got == expected_bytes(texts(docs), length)


def test_matches_grow_in_stretches_to_where_the_longest_ends():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 100, n).astype(np.uint8) for n in (400, 1, 90)]
    index = RunLengthIndex(texts, 30)
    whole = "|".join(t.tobytes().decode() for t in texts)
    data = np.concatenate([texts[0][50:250], rng.integers(97, 101, 300).astype(np.uint8), texts[2]])
    begins, ends = np.array([0, 200, 300, 500]), np.array([200, 300, 500, 590])
    first, end, reach = index.matches(data, begins, ends)
    found = {place: min(r - place, 30) for a, b, r in zip(first.tolist(), end.tolist(), reach.tolist(), strict=True) for place in range(a, b)}
    query = data.tobytes().decode()
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        for place in range(a, b):
            assert found[place] == max(n for n in range(min(30, b - place) + 1) if query[place : place + n] in whole)
    # A long match takes few steps, however long it is.
    assert np.sum(end <= 200) < 20


def test_repeated_bytes_of_no_documents(docs):
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_open_cases_have_the_same_anchors_at_any_place_of_a_long_text():
    tail = np.random.default_rng(1).integers(97, 123, 2000, np.uint8).tobytes()
    long = b"-" * (1 << 24) + tail
    rows = [(0, 0, False, 1, 0, b"+" * 200), (0, 0, True, 2, 0, long), (0, 0, True, 3, 1 << 24, tail)]
    names = ["shard", "part", "query", "id", "begin", "text"]
    found = pa.Table.from_batches(repeated_bytes._search(100)([pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])]))
    own = {k: {(r["end"], r["anchor"]) for r in found.to_pylist() if r["id"] == k and r["begin"] > 1 << 24} for k in (2, 3)}
    assert len(own[3]) > 20
    assert own[2] == own[3]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def words_and_characters(text):
    return [w for word in words(text) for w in re.findall(r"[\u0e00-\u0eff\u2e80-\u312f\u4e00-\u9fff]|[^\u0e00-\u0eff\u2e80-\u312f\u4e00-\u9fff]+", word)]


@pytest.mark.parametrize(("least", "options"), [(1, {}), (5, {"least_words": 5})])
def test_shared_lines_keep_the_first_and_cut_the_rest(docs, least, options):
    seen, want = set(), {}
    for key, text in sorted(texts(docs).items()):
        kept, lines = [], re.findall(r"[^\n]*\n|[^\n]+$", text or "")
        for i, line in enumerate(lines):
            unit, n = tuple(words_and_characters(line)), i + 1
            few = len(unit) < least
            while len(unit) < 5 and n < len(lines):
                unit, n = unit + tuple(words_and_characters(lines[n])), n + 1
            if few or unit not in seen:
                kept.append(line)
            seen |= set() if few else {unit}
        want[key] = text and "".join(kept)
    out = line_dedup.remove_repeated_lines(docs, spans="cut", **options)
    assert out.columns == [*docs.columns, "cut"]
    assert texts(out) == want
    original = texts(docs)
    for r in out.where(F.size("cut") > 0).collect():
        assert len(original[r.doc_id].encode()) - sum(s.end - s.begin for s in r.cut) == len(r.text.encode())


def test_shared_lines_with_repeated_rows_and_null_keys(spark):
    line = "one two three four five six"
    rows = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (3, None)], "doc_id long, text string")
    out = line_dedup.remove_repeated_lines(rows).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out if r.text is not None) == [(0, line), (1, ""), (1, ""), (2, "")]


def test_short_shared_lines_are_cut_too(spark):
    # Made-up texts; the second line has no spaces, so it is one word.
    shared = "All rights reserved.\n今日はとても良い天気です\n"
    rows = spark.createDataFrame([(1, f"{shared}--\nfirst"), (2, f"{shared}--\nsecond")], "doc_id long, text string")
    assert texts(line_dedup.remove_repeated_lines(rows)) == {1: f"{shared}--\nfirst", 2: "--\nsecond"}


def test_a_short_line_counts_with_what_follows_it(spark):
    # Made-up texts: a common word as a line of its own, and a passage of short lines.
    rows = [(1, "Yes\nhow are you today sir\nNo"), (2, "Yes\nnot so well I fear\nNo"), (3, "Oh\nYes\nhow are\nyou today sir\nWell")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as _cut_spans"))
    assert texts(out) == {1: rows[0][1], 2: "Yes\nnot so well I fear\n", 3: "Oh\nyou today sir\nWell"}
    assert out.columns == ["doc_id", "text", "_cut_spans"] and out.where("_cut_spans = 1").count() == 3


def test_shared_lines_of_no_documents(docs):
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def benchmark(spark, docs):
    known = texts(docs)
    rows = [(10, " ".join(words(known[4])[2:20])), (9, "Ab ab, AB"), (2, "smile"), (3, None), (5, "!!"), (None, "日本語 " * 3), (10, "end")]
    return spark.createDataFrame(rows, "item_id int, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_equals_a_search_of_every_window(docs, benchmark, block_bytes):
    known, items = texts(docs), [(r.item_id, words(r.text)) for r in benchmark.collect()]
    for row in decontamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect():
        own = words(known[row.doc_id])
        hit, found = set(), set()
        for item, unit in items:
            size = min(10, len(unit))
            windows = {tuple(unit[i : i + size]) for i in range(len(unit) - size + 1)} if size else set()
            for i in range(len(own) - size + 1) if size else ():
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, list(row["items"])) == (len(own), len(hit), sorted(found)), row.doc_id


def test_decontamination_cuts_spans_and_drops_documents(spark, docs):
    item = "the quick brown fox jumps over the lazy dog today again"
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    clean = "nothing of the kind stands in this text at all, whatever one looks for in it"
    rows = spark.createDataFrame([(1, f"{clean}. {item}! {clean}"), (2, item.upper()), (3, clean), (4, None)], "doc_id long, text string")
    out = texts(decontamination.remove_contamination(rows, bench))
    assert out == {1: f"{clean}. ! {clean}", 3: clean, 4: None}
    assert decontamination.remove_contamination(docs, bench.limit(0)).count() == docs.count()
