"""Token files, web archives and piece encoding: exact round trips."""

import base64
import hashlib
import io
import itertools
import os
import zipfile
import zlib

import numpy as np
import pytest
import zstandard

from touchline.llm import sentence_pieces, token_files, web_archives
from touchline.sources.sinks import scratch_dir


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that hold the file's own tokens.
    own = [(2000, "one<|endoftext|> two <|ENDOFTEXT|>\n<|startoftext|>"), (2001, "<|endoftext|>"), (2002, "ÿ\tž ß\r\n\u00a0x")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(own, "doc_id long, text string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few documents make several files
    files = token_files.write_token_files(docs, path, scratch_dir(spark, "tokens"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert token_files.read_token_files(files).rdd.getNumPartitions() == files.count() > 1
    got, start = {r.doc_id: r for r in token_files.read_token_files(files, ids=True).collect()}, 0
    rows = docs.select("doc_id", "text").orderBy("doc_id").collect()
    assert len(got) == len(rows)
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = got[key]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_no_documents(spark, docs):
    files = token_files.write_token_files(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), scratch_dir(spark, "tokens"))
    assert token_files.read_token_files(files).count() == 0


def test_token_file_is_plain_zstandard_and_notices_damage():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, frame_bytes=64)
    documents = [np.arange(n, dtype="<u4").tobytes() for n in (0, 3, 40, 1, 0, 17)]
    for key, ids in enumerate(documents):
        writer.add(key, ids)
    writer.close()
    raw = out.getvalue()
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read()
    assert whole == b"".join(documents)
    reader = token_files.TokenFileReader(io.BytesIO(raw), len(raw))
    assert [reader.document(i) for i in (5, 0, 2, 1, 4, 3)] == [documents[i] for i in (5, 0, 2, 1, 4, 3)]
    table = len(raw) - 9 - 12 * len(reader.frames)
    broken = raw[: table + 8] + bytes([raw[table + 8] ^ 1]) + raw[table + 9 :]
    with pytest.raises(ValueError, match="checksum"):
        token_files.TokenFileReader(io.BytesIO(broken), len(broken)).document(1)


def test_archives_give_back_every_page(spark):
    # Pages made up for this test.
    html = {1: "<p>é</p>", 2: "", 3: None, 4: "<p>é</p>", 5: "x" * 100_000, 6: "\r\n\r\nWARC/1.1\r\n", 7: "<p>é</p>"}
    pages = spark.createDataFrame([(k, f"http://a/{k} b\n", v) for k, v in html.items()], "page_id long, url string, html string").repartition(3)
    files = web_archives.write_archives(pages, scratch_dir(spark, "archives"))
    got = {r.page_id: r for r in web_archives.read_archives(files, payload=True).collect()}
    last = {v or "": k for k, v in html.items()}
    assert set(got) == set(html)
    for key, text in html.items():
        raw, row = (text or "").encode(), got[key]
        first = last[text or ""] == key
        assert (row.payload_bytes, row.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first else ("revisit", last[text or ""]))
        assert (row.payload is None) if not first else bytes(row.payload) == raw


def test_zip_members_are_found_in_wide_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for k in range(4):
            package.writestr(f"m{k}", bytes([65 + k]) * 90)
        package.writestr("packed", b"z" * 500, zipfile.ZIP_DEFLATED)
    raw = out.getvalue()
    members = web_archives.ZipMembers(io.BytesIO(raw), len(raw))
    assert sorted(members.members) == ["m0", "m1", "m2", "m3"]
    assert [members.range(*members.place(f"m{k}")) for k in range(4)] == [bytes([65 + k]) * 90 for k in range(4)]


def test_pieces_are_those_of_the_library(docs, pieces):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentence_pieces.encode(docs, pieces)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = sentence_pieces.decode(encoded, pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id]), row.doc_id
        assert row.text == texts[row.doc_id]


def test_words_move_between_tasks_as_lists(docs, pieces):
    plan = sentence_pieces.encode(docs, pieces)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Generate" not in plan and "Join" not in plan


def test_long_words_get_the_ids_of_the_library(spark, pieces):
    from sentencepiece import SentencePieceProcessor

    # Made-up words around the length from which they are merged one by one, some with characters that have no piece.
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["abandonment" * 20, "z" * 59 + "\u16a0", *("internationalization"[k:] + "tion" * 12 for k in range(12)), "\u16a0" * 70, "     " + "e" * 62]
    rows = sentence_pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces).collect()
    assert {r.doc_id: r.ids for r in rows} == dict(enumerate(map(library.encode, texts)))


def test_unigram_tables_encode_by_their_own_fold(spark):
    pieces = sentence_pieces.Pieces(("▁", "a", "b", "ab", "▁a", "bab"), (-3.0, -2.0, -2.5, -3.0, -2.5, -3.5), tuple(range(6)), 300)
    texts = spark.createDataFrame([(1, "abab b"), (2, None), (3, "bab"), (4, "b é")], "doc_id long, text string")
    rows = sentence_pieces.encode(texts, pieces, sentence_pieces.viterbi).collect()
    assert {r.doc_id: r.ids for r in rows} == {1: [4, 5, 0, 2], 2: [], 3: [0, 5], 4: [0, 2, 0, 300 + 0xC3, 300 + 0xA9]}


def test_viterbi_takes_the_best_of_all_paths(spark):
    table = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.5, "ba": -4.0, "bab": -4.5, "abab": -9.0}
    pieces = sentence_pieces.Pieces(tuple(table), tuple(table.values()), tuple(range(len(table))), 300)
    words = ["▁" + "".join(w) for n in (1, 3, 6) for w in itertools.product("ab", repeat=n)]

    def best(word):
        return 0.0 if not word else max(table[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in table)

    frame = spark.createDataFrame([(w,) for w in words], "word string")
    names = list(table)
    for word, ids in sentence_pieces.viterbi(frame, pieces.table(spark), 4).collect():
        assert "".join(names[i] for i in ids) == word
        assert sum(table[names[i]] for i in ids) == pytest.approx(best(word))
