"""Documents whose sets of five-word shingles are alike, found with bands of MinHash values.

In scripts without spaces between words, each character counts as a word.

Each of TREES bands has a string of MinHash values for each document, and two documents meet in a band if their
strings are equal. The strings have one length for all documents: the longest, up to FULL_DEPTH, with which a pair at
the wanted similarity meets in some band with the target probability. What meets is then compared exactly, shingle by
shingle.

No step lists the pairs of a group. Documents with one set of shingles count as one text. Those that share a prefix
are tied to the smallest of them; tied documents form clusters, and clusters are compared in tiles of at most
two blocks of documents, each tile giving one row per document. So a group of copies of any size spreads over
tasks, and only texts that differ from each other are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.storage import staged
from touchline.llm.texts import Words, byte_view, mix, slices

WORDS = 5
SIMILARITY = 0.8
TREES = 24
FULL_DEPTH = 10
RECALL = 0.999
#: Documents in a block of a tile.
BLOCK = 512


def prefix_depth(similarity: float, recall: float, trees: int = TREES, depth: int = FULL_DEPTH) -> int:
    """The greatest length of bands with which a pair of this similarity meets in one of them as often as ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(words: Words, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and the offsets of the texts in them; a text of fewer words is one shingle."""
    hashes, at = words.windows(size)
    text = np.searchsorted(words.first, at, "right") - 1
    count = np.diff(words.first)
    few = np.flatnonzero((count > 0) & (count < size))
    hashes = np.concatenate([hashes, words.joined(words.first[few], words.first[few + 1])[:, 0]])
    text = np.concatenate([text, few])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _prefixes(hashes: np.ndarray, begins: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """One hash of the ``depth`` MinHash values of each band, for each text."""
    seeds = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64)).reshape(2, trees, depth)
    out = np.zeros((len(begins), trees), np.uint64)
    for tree in range(trees):
        for level in range(depth):
            least = np.minimum.reduceat((hashes ^ seeds[0, tree, level]) * (seeds[1, tree, level] | np.uint64(1)), begins)
            out[:, tree] = mix(out[:, tree] + least)
    return out


def _sketch(trees: int, depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for i, j in slices(offsets):
                found, ends = shingles(Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], characters=True))
                some = np.flatnonzero(np.diff(ends))
                prefixes = _prefixes(found, ends[some], trees, depth) if len(some) else np.zeros((0, trees), np.uint64)
                sums = [np.add.reduceat(mix(found + np.uint64(k)), ends[some]) if len(some) else found for k in (1, 2)]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, prefixes.size + 1, trees), pa.int32()), pa.array(prefixes.ravel().view(np.int64)))
                place = np.full(j - i, -1)
                place[some] = np.arange(len(some))
                place = pa.array(place, mask=place < 0)
                made = [pa.array(x.view(np.int64)).take(place) for x in sums] + [lists.take(place)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *made], names=["id", "s1", "s2", "prefixes"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by the bytes of its shingles."""
    for batch in batches:
        data, offsets = byte_view(batch.columns[-1])
        for i, j in slices(offsets):
            found, ends = shingles(Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], characters=True))
            sets = pa.array([found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns[:-1]), sets], names=[*batch.schema.names[:-1], "shingles"])


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the similarity, exactly, as a symmetric square."""
    sizes = np.array([len(s) for s in sets])
    terms, term, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[term] > 1  # the others are in no intersection
    row = np.repeat(np.arange(len(sets)), sizes)[shared]
    term = (np.cumsum(uses > 1) - 1)[term[shared]]
    order = np.argsort(term, kind="stable")
    row, term = row[order], term[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((uses > 1).sum()), 4096):
        i, j = np.searchsorted(term, [first, first + 4096])
        has = np.zeros((len(sets), term[j - 1] - first + 1), np.float32)
        has[row[i:j], term[i:j] - first] = 1
        common += has @ has.T
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(near, False)
    return near


def _compare(rows: list[dict], similarity: float) -> list[tuple]:
    """(id, smallest id that it is tied to here, links) for the documents of a tile."""
    rows = sorted({r["id"]: r for r in rows}.values(), key=lambda r: r["id"])
    block = np.array([r["block"] for r in rows])
    near = alike([np.frombuffer(r["shingles"], np.uint64) for r in rows], similarity)
    if block.min() != block.max():
        near &= block[:, None] != block
    root, links = np.arange(len(rows)), near.sum(1)
    np.fill_diagonal(near, True)
    while True:
        lower = np.where(near, root, len(rows)).min(1)
        if (lower == root).all():
            return [(r["id"], rows[k]["id"], int(n)) for r, k, n in zip(rows, root, links, strict=True) if n]
        root = lower


def _tiles(similarity: float):
    """A task that compares tiles; the rows of a tile follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            ids, roots, links = zip(*found, strict=True) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(roots, kind), pa.array(links, pa.int64())], names=["id", "root", "links"])

        tile, held, found, kind = None, [], [], pa.int64()
        for batch in batches:
            kind = batch.schema.field("id").type
            for row in batch.to_pylist():
                if (now := (row["cluster"], row["i"], row["j"])) != tile:
                    found += _compare(held, similarity) if len(held) > 1 else []
                    tile, held = now, []
                held.append(row)
            yield done(found, kind)
            found = []
        yield done(_compare(held, similarity) if len(held) > 1 else [], kind)

    return run


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its key, ``text_id``, ``class_id``, ``n_copies`` and ``n_links``.

    ``text_id`` is the smallest key with the same set of shingles and ``n_copies`` how many rows have it. ``n_links``
    counts the other texts with a Jaccard similarity of at least ``similarity``. ``class_id`` is the smallest key
    of the documents that copies and links connect. Texts without words are like no other. Rows that share a
    key are taken as one document with several texts, and those with a null key tie nothing together.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    depth = prefix_depth(similarity, recall, trees)
    rows = staged(source.mapInArrow(_sketch(trees, depth), f"id {kind}, s1 long, s2 long, prefixes array<long>"), "sketches")
    texts = staged(rows.where("s1 is not null").groupBy("s1", "s2").agg(F.min("id").alias("text_id"), F.count("*").alias("n_copies"), F.first("prefixes").alias("prefixes")), "texts")

    placed = texts.where("text_id is not null").select(F.col("text_id").alias("id"), F.posexplode("prefixes").alias("tree", "prefix"))
    shared = placed.groupBy("tree", "prefix").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    tied = components(placed.join(shared, ["tree", "prefix"]).select("id", "least"))
    clusters = tied.toDF("id", "cluster").union(tied.select("component", "component").distinct())
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    sets = blocks.hint("merge").join(source, "id").select("id", "cluster", "block", "blocks", "text")
    sets = sets.mapInArrow(_shingle_sets, f"id {kind}, cluster {kind}, block int, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = sets.withColumn("other", other).select(
        "id", "cluster", "block", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    tiles = tiles.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
    checked = staged(tiles.mapInArrow(_tiles(similarity), f"id {kind}, root {kind}, links long"), "links")

    links = checked.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(checked.select("id", "root")).toDF("id", "class_id")
    known = texts.select("s1", "s2", F.col("text_id").alias("id"), "n_copies").join(links, "id", "left").join(classes, "id", "left")
    known = known.select("s1", "s2", F.col("id").alias("text_id"), F.coalesce("class_id", "id").alias("class_id"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    worded = rows.select("id", "s1", "s2").join(known, ["s1", "s2"]).select(F.col("id").alias(key), "text_id", "class_id", "n_copies", "n_links")
    own = F.col("id")
    alone = rows.where("s1 is null").select(own.alias(key), own.alias("text_id"), own.alias("class_id"), F.lit(1).cast("long"), F.lit(0).cast("long"))
    return worded.union(alone)


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, without those that repeat an earlier document of their class.

    The document with the smallest key of each class stays; rows with a null key stay too.
    """
    classes = near_duplicates(docs, similarity, key=key, text=text)
    repeats = classes.where(F.col(key) != F.col("class_id")).select(F.col(key).alias("_repeat"))
    return docs.join(repeats, docs[key] == repeats["_repeat"], "left_anti")


__all__ = ["drop_near_duplicates", "near_duplicates", "prefix_depth"]
