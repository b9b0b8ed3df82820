"""Near copies by 64-bit fingerprints of their word shingles, with no pair within the radius missed.

Alike texts share most shingles, so most bits of their fingerprints agree. To find all pairs that differ in at most ``radius``
bits, fingerprints are looked up in 2 ** (radius + 1) - 1 tables, each under a mask. The masks are built so that for any
``radius`` bits some mask leaves all of them out: every bit has a vector of radius + 1 binary digits, a table has another, and
the mask holds the bits whose vector has an odd product with the table's. Few vectors never span the whole space, so some
table's vector has an even product with all of them. Two fingerprints within the radius are equal there.

Equal fingerprints count once. The others that meet in a table are compared in tiles of two blocks at most, and a tile
reports one row for each fingerprint, never its pairs; so a group of near copies of any size spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.storage import staged
from touchline.llm.texts import byte_view, slices
from touchline.operators.joins import HOT_KEY_ROWS, salted_join

WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a block of a tile.
BLOCK = 1024
_SHINGLES = 1 << 16
_SPACES = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks of which, for any ``radius`` bits, at least one holds none of them."""
    tables = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(bits) if ((bit % tables + 1) & table).bit_count() % 2) for table in range(1, tables + 1)]


def fingerprints(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The fingerprint of each text: the bits that are set in over half of its shingles' XXH64 hashes; 0 without words.

    Words lie between ASCII white space, A-Z are lower-cased, and a shingle joins its words by single spaces. A text of
    fewer words is one shingle.
    """
    space = _SPACES[data]
    begin = np.ones(len(data) + 1, bool)
    begin[1:-1] = space[:-1]
    begin[offsets] = True
    starts = np.flatnonzero(begin[:-1] & ~space)
    end = np.ones(len(data) + 1, bool)
    end[1:-1] = space[1:]
    end[offsets] = True
    ends = np.flatnonzero(end[1:] & ~space) + 1
    first = np.searchsorted(starts, offsets)
    sizes = np.diff(first)

    # All words again, with one space after each, so that every shingle is a slice.
    stops = np.cumsum(ends - starts + 1)
    plain = np.full(stops[-1] if len(stops) else 0, 0x20, np.uint8)
    letters = np.ones(len(plain), bool)
    letters[stops - 1] = False
    plain[letters] = _LOWER[data[~space]]
    plain = plain.tobytes()

    text = np.repeat(np.arange(len(sizes)), np.where(sizes, np.maximum(sizes - words + 1, 1), 0))
    counts = np.bincount(text, minlength=len(sizes))
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
    until = stops[np.minimum(at + words, first[text + 1]) - 1] - 1
    at = stops[at] - (ends - starts)[at] - 1
    set_ = np.zeros((len(sizes), 64), np.int64)
    for i in range(0, len(text), _SHINGLES):
        some = text[i : i + _SHINGLES]
        spans = zip(at[i : i + _SHINGLES].tolist(), until[i : i + _SHINGLES].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans), np.uint64, len(some))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        new = np.flatnonzero(np.diff(some, prepend=-1))
        set_[some[new]] += np.add.reduceat(bits, new, 0, np.int64)
    return np.packbits(2 * set_ > counts[:, None], 1, "little").view(np.uint64).ravel()


def _fingerprint(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for i, j in slices(offsets):
                made = fingerprints(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(made.view(np.int64))], names=["id", "fingerprint"])

    return run


def _roots(codes: np.ndarray, blocks: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a tile the first that links tie it to; in a tile of two blocks only links between them count."""
    near = np.bitwise_count(codes[:, None] ^ codes) <= radius
    if blocks[0] != blocks[-1]:
        near &= blocks[:, None] != blocks
        np.fill_diagonal(near, True)
    root = np.arange(len(codes), dtype=np.int32)
    while True:
        lower = np.where(near, root, np.int32(len(codes))).min(1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(radius: int):
    """A task that compares tiles, one row each, and returns the documents that are tied to an earlier one of their tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            rows, ends = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            blocks, codes = (rows.field(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            near, root = [], []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                found = _roots(codes[a:b].view(np.uint64), blocks[a:b], radius)
                tied = np.flatnonzero(found != np.arange(b - a))
                near.append(tied + a)
                root.append(found[tied] + a)
            if near:
                yield pa.RecordBatch.from_arrays([rows.field(1).take(pa.array(np.concatenate(x))) for x in (near, root)], names=["id", "root"])

    return run


def fingerprint_components(docs: DataFrame, radius: int = RADIUS, words: int = WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each row of ``docs``, its ``fingerprint`` (a 64-bit integer) and ``component_id``.

    Fingerprints link if they differ in at most ``radius`` bits, and ``component_id`` is the smallest key that links reach, the
    row's own included. Texts without words (null ones too) share the fingerprint 0, which links like any other. Rows with a null key
    are returned, and tie nothing together; their component is null if no row with a key has their fingerprint. Rows that
    share a key are one document with several fingerprints. Other columns of ``docs`` are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    marked = staged(source.mapInArrow(_fingerprint(words), f"id {kind}, fingerprint long"), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n")), "fingerprints")

    masks = F.array(*(F.lit(m - 2**64 if m >> 63 else m).cast("long") for m in covering_masks(radius)))
    masked = F.posexplode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseAND(m))).alias("table", "part")
    placed = distinct.where("id is not null").select("id", "fingerprint", masked)
    met = placed.groupBy("table", "part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = placed.join(met, ["table", "part"]).withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = ["table", "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]
    tiles = dealt.groupBy(*tile).agg(F.sort_array(F.collect_list(F.struct("block", "id", "fingerprint"))).alias("members"))
    links = tiles.select("members").mapInArrow(_compare(radius), f"id {kind}, root {kind}")
    reached = components(links).toDF("id", "component_id")

    known = distinct.join(reached, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    hot = F.broadcast(distinct.where(F.col("n") > HOT_KEY_ROWS).select("fingerprint", F.lit(True).alias("_hot")))
    joined = salted_join(marked, known, "fingerprint", "inner", ["id"], hot=hot)
    return joined.select(F.col("id").alias(key), "fingerprint", "component_id")


__all__ = ["covering_masks", "fingerprint_components", "fingerprints"]
