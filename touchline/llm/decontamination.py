"""Benchmark decontamination: find training text that repeats test items, and take it out.

The windows of the test items (ten words each; a shorter item is one window) are hashed and broadcast as
one sorted set. Every document is scanned whole, each hit is compared word by word, and the words in
hits, or the documents that hold them, can be removed.

A broadcast never exceeds ``block_bytes`` of item text. A larger benchmark is dealt out by hash over several
blocks; each takes one more pass over the documents, with the words hit so far carried along.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.storage import staged
from touchline.llm.texts import Words, byte_view, slices

WINDOW = 10
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22


class ItemWindows:
    """The windows of a block of test items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(dict))
        for item, text in items:
            words = Words(*byte_view(pa.array([text])))
            if size := min(window, len(words)):
                for key, at in zip(*words.windows(size), strict=True):
                    self.found[size][int(key)].setdefault(words.spelled(at, at + size), set()).add(item)
        self.found = {size: dict(keys) for size, keys in self.found.items()}
        self.sorted = {size: np.sort(np.fromiter(keys, np.uint64, len(keys))) for size, keys in self.found.items()}
        self.filters = {}
        for size, keys in self.sorted.items():
            self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[size][keys >> np.uint64(64 - _FILTER_BITS)] = True

    def scan(self, words: Words) -> tuple[np.ndarray, list[tuple[int, str | None]]]:
        """Which words lie in a test window, and the (first word, item) of each window found."""
        hit, items = np.zeros(len(words), bool), []
        for size, keys in self.sorted.items():
            hashes, at = words.windows(size)
            likely = np.flatnonzero(self.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(keys, hashes[likely]), len(keys) - 1)
            for i in likely[keys[place] == hashes[likely]]:
                word = int(at[i])
                for item in self.found[size][int(hashes[i])].get(words.spelled(word, word + size), ()):
                    hit[word : word + size] = True
                    items.append((word, item))
        return hit, items


def _without(data: np.ndarray, begin: int, words: Words, hit: np.ndarray) -> bytes:
    """The text of one document without the runs of words that ``hit`` marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    kept, at = [], begin
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(data[at : words[0][a]].tobytes())
        at = words[1][b - 1]
    return b"".join([*kept, data[at : words[2]].tobytes()])


def _pass(index, text: str, state: dict[str, str], cut: bool):
    """A task that scans ``text`` for one block of items and adds to what earlier blocks found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        for batch in batches:
            data, offsets = byte_view(batch.column(text))
            before = batch.column(state["hits"]), batch.column(state["items"])
            n_words, n_hit, hits, items, texts = [], [], [], [], []
            for i, j in slices(offsets):
                begin = offsets[i]
                words = Words(data[begin : offsets[j]], offsets[i : j + 1] - begin)
                hit, found = windows.scan(words)
                by_text = defaultdict(set)
                for word, item in found:
                    by_text[i + int(np.searchsorted(words.first, word, "right")) - 1].add(item)
                for k in range(i, j):
                    a, b = words.first[k - i], words.first[k - i + 1]
                    own = hit[a:b]
                    if (packed := before[0][k].as_py()) is not None:
                        own = own | np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a).astype(bool)
                    n_words.append(b - a)
                    n_hit.append(int(own.sum()))
                    hits.append(np.packbits(own).tobytes() if n_hit[-1] else None)
                    items.append(sorted({*(before[1][k].as_py() or ()), *(by_text[k] - {None} if k in by_text else ())}))
                    if cut and n_hit[-1]:
                        spans = words.starts[a:b] + begin, words.ends[a:b] + begin, offsets[k + 1]
                        texts.append(_without(data, offsets[k], spans, own).decode())
                    elif cut:
                        texts.append(batch.column(text)[k].as_py())
            made = {
                state["n_words"]: pa.array(n_words, pa.int64()), state["n_hit"]: pa.array(n_hit, pa.int64()),
                state["hits"]: pa.array(hits, pa.binary()), state["items"]: pa.array(items, pa.list_(pa.string())),
            }
            if cut:
                made[text] = pa.array(texts, batch.schema.field(text).type)
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([made.get(n, batch.column(n)) for n in names], names=names)

    return run


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, text: str, cut: bool):
    """``docs`` with what was found in columns whose names no column of ``docs`` has."""
    prefix = "_"
    while any(c.lower().startswith(prefix + "found_") for c in docs.columns):
        prefix += "_"
    state = {k: f"{prefix}found_{k}" for k in ("n_words", "n_hit", "hits", "items")}
    kinds = {"n_words": "bigint", "n_hit": "bigint", "hits": "binary", "items": "array<string>"}
    out = docs.select("*", *(F.lit(None).cast(kinds[k]).alias(name) for k, name in state.items()))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(2 * size / block_bytes)) if size > block_bytes else 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        index = docs.sparkSession.sparkContext.broadcast(ItemWindows([tuple(r) for r in part.collect()], window))
        out = out.mapInArrow(_pass(index, text, state, cut and k == blocks - 1), T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
        if k < blocks - 1:
            out = staged(out, "decontamination")
    return out, state


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_hit`` (words in test windows) and the sorted ``items`` found.

    A null or empty text has no words. A test item without words matches nothing; one without an id still
    counts for ``n_hit`` but is not listed. Repeated documents and items are each judged as they stand.
    """
    out, state = _scanned(docs.select(key, text), benchmark, window, block_bytes, text, False)
    return out.select(key, *(F.col(state[c]).alias(c) for c in ("n_words", "n_hit", "items")))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop_share: float = 0.5,
    block_bytes: int = BLOCK_BYTES, text: str = "text",
) -> DataFrame:
    """``docs`` without the words that repeat test items; documents with ``drop_share`` of such words go altogether.

    All columns keep their names and values but for ``text``. Texts without hits stay as they are, null too.
    """
    out, state = _scanned(docs, benchmark, window, block_bytes, text, True)
    hit, words = F.col(state["n_hit"]), F.col(state["n_words"])
    return out.where((hit == 0) | (hit < drop_share * words)).select(*docs.columns)


__all__ = ["find_contamination", "remove_contamination"]
