"""The documents that fit a text best by shared words, exactly, with rare words and short documents counting more.

A document's words are reduced to those that some query asks for, with their numbers: a small table in place of the texts. What a
word adds to a score is its weight, which all documents share, times its impact, which grows with its share of the document.

Tasks fold the impacts of each document into a sketch: a fixed number of places, words dealt to them by hash, each holding the
greatest impact of its words. Added up with a query's weights, a sketch gives a score that the document can't exceed, and one
product of matrices gives those bounds for all queries of a block. Documents are then scored exactly in the order of their bounds,
until no bound left reaches the worst of the best scores so far.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.texts import Words, byte_view, slices

RESULTS = 50
#: Places of a sketch, a power of two.
PLACES = 2048
#: Queries, and bytes of their texts, that one pass over the documents takes.
QUERY_BLOCK = 1024
QUERY_BYTES = 1 << 23
_DOCUMENTS = 2048
_TURN = 64
#: Sums of products in single precision stay within this factor.
_ROUNDING = 1.001


@dataclass
class Queries:
    """The distinct words of some queries: hashes in order, and for each query its words' numbers, from ``first[i]`` on."""

    ids: pa.Array
    terms: np.ndarray
    words: np.ndarray
    first: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Queries:
        """From rows of (id, text); rows that share an id are one query."""
        coded = table.column(0).combine_chunks().dictionary_encode()
        data, offsets = byte_view(table.column(1))
        found = Words(data, offsets)
        query = np.repeat(coded.indices.to_numpy(zero_copy_only=False), np.diff(found.first))
        terms, words = np.unique(found.hashes, return_inverse=True)
        query, words = np.divmod(np.unique(query.astype(np.int64) * len(terms) + words), max(len(terms), 1))
        return cls(coded.dictionary, terms, words, np.searchsorted(query, np.arange(len(coded.dictionary) + 1)))


@dataclass
class Corpus:
    """Number of documents with words, number of their words, and the weight of each term."""

    documents: int
    words: int
    weights: np.ndarray

    @classmethod
    def count(cls, documents: int, words: int, holding: np.ndarray) -> Corpus:
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
        return cls(documents, words, np.array(weights, np.int64))

    def impacts(self, times: np.ndarray, length: np.ndarray, held: np.ndarray) -> np.ndarray:
        """What each term adds to its document, before its weight; ``held`` says how many terms each document has."""
        lengths, kind = np.unique(length, return_inverse=True)
        norms = np.array([100 - 50 + 50 * int(n) * self.documents // self.words for n in lengths], np.int64)
        return 1_000_000_000 * times // (1000 * times + 20 * np.repeat(norms[kind], held))


def _count(terms):
    """A task that turns texts into their number of words and the numbers of the terms they hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for i, j in slices(offsets):
                words = Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                length = np.diff(words.first)
                place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
                held = np.flatnonzero(known[place] == words.hashes) if len(known) else place[:0]
                text = np.searchsorted(words.first, held, "right") - 1
                pairs, times = np.unique(text * max(len(known), 1) + place[held], return_counts=True)
                text, term = np.divmod(pairs, max(len(known), 1))
                some = np.flatnonzero(length)
                ends = np.concatenate([np.searchsorted(text, some), [len(text)]]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (term, times)]
                ids = batch.column(0).slice(i, j - i).take(pa.array(some))
                yield pa.RecordBatch.from_arrays([ids, pa.array(length[some].astype(np.int64)), *lists], names=["id", "length", "terms", "times"])

    return run


class Best:
    """The best k (score, id) pairs of each query so far; equal scores go by smaller id."""

    def __init__(self, queries: Queries, corpus: Corpus, k: int, places: int):
        self.queries, self.corpus, self.k = queries, corpus, k
        self.place = (queries.terms % np.uint64(places)).astype(np.int64)
        self.asked = np.zeros((places, len(queries.ids)), np.float32)
        query = np.repeat(np.arange(len(queries.ids)), np.diff(queries.first))
        np.add.at(self.asked, (self.place[queries.words], query), corpus.weights[queries.words])
        self.weight = np.zeros(len(queries.terms), np.int64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        self.least = np.ones(len(queries.ids), np.int64)
        self.scored = 0

    def look(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Compare all queries with some documents; the terms of document d begin at ``first[d]``."""
        sketches = np.zeros((len(ids), len(self.asked)), np.float32)
        np.maximum.at(sketches, (np.repeat(np.arange(len(ids)), np.diff(first)), self.place[terms]), impacts)
        bounds = (sketches @ self.asked).T * _ROUNDING
        for query in np.flatnonzero(bounds.max(1, initial=0) >= self.least):
            own = self.queries.words[self.queries.first[query] : self.queries.first[query + 1]]
            self.weight[own] = self.corpus.weights[own]
            bound = bounds[query]
            some = np.flatnonzero(bound >= self.least[query])
            some = some[np.argsort(-bound[some], kind="stable")]
            for i in range(0, len(some), _TURN):
                if bound[some[i]] < self.least[query]:
                    break
                turn = some[i : i + _TURN]
                self._score(query, ids, first, terms, impacts, turn[bound[turn] >= self.least[query]])
            self.weight[own] = 0

    def _score(self, query: int, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, some: np.ndarray) -> None:
        sizes = first[some + 1] - first[some]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(first[some] - ends + sizes, sizes)
        # A document with a bound above 0 has a term, so no part of the sum is empty.
        scores = np.add.reduceat(self.weight[terms[at]] * impacts[at], ends - sizes)
        self.scored += len(some)
        use = scores >= self.least[query]
        scores, ids = (np.concatenate(x) for x in zip(self.found[query], (scores[use], ids[some[use]]), strict=True))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]


def _search(queries, k: int, places: int):
    """A task that searches its documents and reports the best of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*queries.value, k, places)
        for batch in batches:
            for i in range(0, len(batch), _DOCUMENTS):
                part = batch.slice(i, _DOCUMENTS)
                ids, length = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                sizes = part.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                terms, times = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                best.look(ids, np.concatenate([[0], np.cumsum(sizes)]), terms, best.corpus.impacts(times, length, sizes))
        count = [len(ids) for _, ids in best.found]
        query = best.queries.ids.take(pa.array(np.repeat(np.arange(len(count)), count)))
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best.found, strict=True)) if count else (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([query, pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return run


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = RESULTS, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text", places: int = PLACES,
) -> DataFrame:
    """``query_key``, ``rank`` (from 1), the document's key and ``score`` for the ``k`` documents with the highest scores above 0.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased; they are matched by 64-bit hashes. With N
    documents that have words, L words in all and n in the document, a word that stands in d documents and t times in this one adds
    floor(1000 ln((2N + 2) / (2d + 1))) * (10**9 t div (1000 t + 20 m)), where m = 50 + 50 n N div L. Each word of a query counts once.
    Equal scores go by ascending key.

    Keys of documents are whole numbers. Rows with a null key are left out, of documents and queries alike; those with a null
    text have no words. Documents that share a key are ranked one by one; queries that share one are a single query of all their
    words. Other columns are not read.
    """
    spark = docs.sparkSession
    asked = queries.where(F.col(query_key).isNotNull()).select(F.col(query_key).alias("id"), F.col(query_text).alias("text"))
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-size[0] // QUERY_BLOCK), -(-size[1] // QUERY_BYTES))
    kind, found = queries.schema[query_key].dataType.simpleString(), []
    for block in range(blocks):
        some = Queries.read(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        counted = staged(source.mapInArrow(_count(spark.sparkContext.broadcast(some.terms)), "id long, length long, terms array<int>, times array<int>"), "term-counts")
        total = counted.agg(F.count("*"), F.sum("length")).first()
        holding = np.zeros(len(some.terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        known = spark.sparkContext.broadcast((some, Corpus.count(total[0], total[1] or 0, holding)))
        found.append(staged(counted.mapInArrow(_search(known, k, places), f"query {kind}, id long, score long"), "scores"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = functools.reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


__all__ = ["Best", "Corpus", "Queries", "best_documents"]
