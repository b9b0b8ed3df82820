"""The vectors with the highest inner products, exactly, by KD-trees.

Tasks build a KD-tree over each shard of the vectors: median splits along the widest side, down to small leaves, each
with the tightest box around its vectors. The largest inner product that a box allows orders the leaves of a query,
best first, and the search ends when no box left can beat the query's k-th best score. That score passes on from
leaf to leaf, from shard to shard of a task, and, from a first look at a few vectors, to all tasks.

Queries are taken in blocks of a fixed size, each broadcast to all shards.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import staged

NEIGHBOURS = 10
LEAF = 128
SHARD = 1 << 15
QUERY_BLOCK = 4096
_FIRST_LOOK = 2048


def leaves(vectors: np.ndarray, most: int = LEAF) -> list[np.ndarray]:
    """Rows of the leaves of a KD-tree; equal vectors can share more than one leaf."""
    out, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= most:
            out.append(rows)
            continue
        side = vectors[rows]
        order = np.argpartition(side[:, np.ptp(side, 0).argmax()], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return out


class Best:
    """The best k (score, id) pairs of each query so far; equal scores go by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray):
        self.query_ids, self.queries, self.k, self.least = ids, vectors, k, least.copy()
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def look(self, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare these queries with these vectors."""
        scores = (self.queries[some] @ vectors.T).astype(np.int64)
        use = (scores >= self.least[some, None]) & (ids != self.query_ids[some, None])
        hit = use.any(1)
        if not hit.any():
            return
        some, scores = some[hit], np.where(use[hit], scores[hit], np.iinfo(np.int64).min)
        scores = np.concatenate([self.scores[some], scores], 1)
        ids = np.concatenate([self.ids[some], np.where(use[hit], ids, np.iinfo(np.int64).max)], 1)
        best = np.lexsort((ids, -scores.astype(np.float64) if self.queries.dtype == np.float64 else ~scores), 1)[:, : self.k]
        self.scores[some], self.ids[some] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.least[some] = np.maximum(self.least[some], self.scores[some, -1])

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """All queries against one shard."""
        tree = leaves(vectors)
        low, high = (np.array([f(vectors[rows], 0) for rows in tree]) for f in (np.min, np.max))
        bounds = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
        order = np.argsort(-bounds, 1, kind="stable")
        going = np.arange(len(self.queries))
        for turn in range(len(tree)):
            leaf = order[going, turn]
            open_ = bounds[going, leaf] >= self.least[going]
            going, leaf = going[open_], leaf[open_]
            if not len(going):
                return
            by = np.argsort(leaf, kind="stable")
            for some in np.split(by, np.flatnonzero(np.diff(leaf[by])) + 1):
                rows = tree[leaf[some[0]]]
                self.look(going[some], ids[rows], vectors[rows])


def _matrix(rows: list[list[int]]) -> np.ndarray:
    """Whole numbers as floats where sums of their products stay exact, else as 64-bit integers."""
    out = np.array(rows, np.int64)
    largest = float(np.abs(out.astype(np.float64)).max()) if out.size else 0
    return out.astype(np.float64) if largest**2 * max(1, out.shape[-1]) < 2**52 else out


def _queries(rows: list[tuple[int, list[int]]], k: int, sample: list[tuple[int, list[int]]]) -> dict[int, tuple]:
    """The queries by vector length, each with a score that k of the sampled vectors reach."""
    out = {}
    for size in {len(v) for _, v in rows}:
        own = [(i, v) for i, v in rows if len(v) == size]
        best = Best(np.array([i for i, _ in own]), _matrix([v for _, v in own]), k, np.full(len(own), np.iinfo(np.int64).min))
        some = [(i, v) for i, v in sample if len(v) == size]
        if some:
            best.look(np.arange(len(own)), np.array([i for i, _ in some]), _matrix([v for _, v in some]))
        out[size] = best.query_ids, best.queries, best.least
    return out


def _search(queries, k: int):
    """A task that searches its vectors, a shard at a time, and reports each query's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {size: Best(ids, vectors, k, least) for size, (ids, vectors, least) in queries.value.items()}
        held: dict[int, list] = {size: [] for size in states}

        def shard(size: int) -> None:
            ids, vectors = (np.concatenate(x) for x in zip(*held[size], strict=True))
            exact = states[size]
            if len({vectors.dtype, exact.queries.dtype}) > 1 or np.abs(vectors).max() * np.abs(exact.queries).max() * size >= 2**52:
                exact.queries, vectors = exact.queries.astype(np.int64), vectors.astype(np.int64)
            exact.search(ids, vectors)
            held[size] = []

        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in states:
                some = batch.filter(pa.array(sizes == size))
                if len(some):
                    values = some.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    held[size].append((some.column(0).to_numpy(zero_copy_only=False), _matrix(values)))
                    if sum(len(i) for i, _ in held[size]) >= SHARD:
                        shard(size)
        for size, state in states.items():
            if held[size]:
                shard(size)
            found = state.ids != np.iinfo(np.int64).max
            columns = np.repeat(state.query_ids, found.sum(1)), state.ids[found], state.scores[found]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    return run


def whole_numbers(vectors: DataFrame, scale: float, key: str, vector: str) -> DataFrame:
    """``id`` and ``v``, floor(scale * x) of each component. Null keys and vectors that are null, empty or not finite are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    return used.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def highest_products(
    vectors: DataFrame, is_query, k: int = NEIGHBOURS, scale: float = 1024.0, key: str = "vec_id", vector: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's key and ``score`` for the k best of each query.

    ``is_query`` is a condition on the column ``id``. A query's own row is no candidate, nor is another row with its key;
    vectors of other lengths have no product with it. With fewer than k candidates all are returned.
    """
    rows = whole_numbers(vectors, scale, key, vector)
    queries = rows.where(is_query)
    blocks = max(1, -(-queries.count() // query_block))
    sample = [tuple(r) for r in rows.orderBy(F.xxhash64("id"), "id").limit(_FIRST_LOOK).collect()]
    found = []
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().collect()
        index = vectors.sparkSession.sparkContext.broadcast(_queries([tuple(r) for r in some], k, sample))
        part = rows.mapInArrow(_search(index, k), "query_id long, id long, score long")
        found.append(staged(part, "products") if blocks > 1 else part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = functools.reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


__all__ = ["highest_products", "leaves", "whole_numbers"]
