"""Short codes for vectors: each vector is cut into parts, and each part becomes the number of its nearest codebook entry.

Codebooks are learned from all vectors in a fixed number of rounds. A round assigns every part to its nearest entry and then
moves each entry to the mean of its parts. All sums are of whole numbers, so the result never depends on how rows are dealt.

Most parts keep their entry from round to round, and two bounds show it without looking at the whole codebook: one above the
distance to the part's own entry, one below the distance to every other. Each bound carries the round in which it was
measured. All codebooks since the first are kept, so a bound is widened by how far an entry has moved in all between that
round and now, which is never more than the sum of its steps. Only parts for which the two bounds meet are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.texts import byte_view

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024.0
#: Rows that are compared with a codebook at once.
_ROWS = 4096
#: Bounds are kept in single precision; this share of them covers rounding.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Codebooks:
    """Entries as whole numbers, by part, entry and position within the part, and the scale that made them whole."""

    entries: np.ndarray
    scale: float = SCALE

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Approximate vectors of some codes, a row of entry numbers each."""
        return ((self.entries[np.arange(codes.shape[1]), codes] + 0.5) / self.scale).reshape(len(codes), -1)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part to each entry, as doubles."""
    most = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if (2.0 * most) ** 2 * parts.shape[1] >= 2**53:
        raise ValueError("vectors are too large for exact distances at this scale; choose a smaller one")
    return (parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)


class Bounds:
    """Each part's entry, and what is known of its distances: ``upper`` and ``lower`` with the rounds they were measured in."""

    FIELDS = (("code", np.uint8), ("upper", np.float32), ("lower", np.float32), ("upper_round", np.uint8), ("lower_round", np.uint8))

    def __init__(self, values: Sequence[np.ndarray]):
        self.code, self.upper, self.lower, self.upper_round, self.lower_round = values

    @classmethod
    def unknown(cls, rows: int, parts: int) -> Bounds:
        """Bounds that meet for every part."""
        values = [np.zeros((rows, parts), kind) for _, kind in cls.FIELDS]
        values[1][:] = np.inf
        return cls(values)

    def update(self, vectors: np.ndarray, history: np.ndarray) -> int:
        """Assign all parts to the last codebook of ``history``; returns how many parts were compared with all of its entries."""
        now, scanned = len(history) - 1, 0
        for p in range(self.code.shape[1]):
            books = history[:, p]
            own, part = self.code[:, p].astype(np.int64), vectors[:, p]
            moved = np.sqrt(((books - books[-1]) ** 2).sum(2))
            # The farthest that any entry but the part's own has moved since each round.
            far = moved.argmax(1)
            rest = moved.copy()
            rest[np.arange(len(far)), far] = 0
            since = self.lower_round[:, p]
            others = np.where(far[since] == own, rest.max(1)[since], moved.max(1)[since])
            lower = (self.lower[:, p] - others) * (1 - _MARGIN)
            open_ = np.flatnonzero(~((self.upper[:, p] + moved[self.upper_round[:, p], own]) * (1 + _MARGIN) < lower))
            self.upper[open_, p] = np.sqrt(((part[open_] - books[-1][own[open_]]) ** 2).sum(1))
            self.upper_round[open_, p] = now
            open_ = open_[~(self.upper[open_, p] * (1 + _MARGIN) < lower[open_])]
            scanned += len(open_)
            for first in range(0, len(open_), _ROWS):
                some = open_[first : first + _ROWS]
                found = squared_distances(part[some], books[-1])
                nearest = found.argmin(1)
                self.code[some, p], self.upper[some, p] = nearest, np.sqrt(found[np.arange(len(some)), nearest])
                found[np.arange(len(some)), nearest] = np.inf
                self.lower[some, p], self.lower_round[some, p] = np.sqrt(found.min(1)), now
        return scanned

    def columns(self) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in getattr(self, name)], pa.binary()) for name, _ in self.FIELDS]


def _vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), parts, -1)


def _assign(history, known: bool, last: bool):
    """A task that brings the codes of its vectors up to the newest codebook; the last time it reports errors in place of bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = history.value
        for batch in batches:
            if not len(batch):
                continue
            vectors = _vectors(batch, books.shape[1])
            stored = [byte_view(batch.column(name))[0].view(kind).reshape(len(batch), -1).copy() for name, kind in Bounds.FIELDS] if known else None
            bounds = Bounds(stored) if known else Bounds.unknown(len(batch), books.shape[1])
            bounds.update(vectors, books)
            if last:
                error = ((vectors - books[-1][np.arange(books.shape[1]), bounds.code]) ** 2).sum((1, 2)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("kept"), bounds.columns()[0], pa.array(error)], names=["kept", "code", "error"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column("kept"), batch.column("v"), *bounds.columns()], names=["kept", "v", *(n for n, _ in Bounds.FIELDS)])

    return run


def _sums(parts: int, entries: int):
    """A task that adds up its parts by entry: a row for each position of an entry, and one for their number at position -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            vectors = _vectors(batch, parts)
            codes = byte_view(batch.column("code"))[0].reshape(len(batch), parts)
            total = np.zeros((parts, entries, vectors.shape[2] + 1), np.int64) if total is None else total
            for p in range(parts):
                total[p, :, 0] += np.bincount(codes[:, p], minlength=entries)
                for k in range(vectors.shape[2]):
                    total[p, :, k + 1] += np.bincount(codes[:, p], vectors[:, p, k], entries).astype(np.int64)
        if total is not None:
            part, entry, position = (x.astype(np.int32) for x in np.nonzero(total))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(position - 1), pa.array(total[part, entry, position])], names=["part", "entry", "position", "total"])

    return run


def _moved(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook after each entry has moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, size = book.shape
    rows = state.select("v", "code").mapInArrow(_sums(parts, entries), "part int, entry int, position int, total long")
    total = np.zeros((parts, entries, size + 1), np.int64)
    for r in rows.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect():
        total[r.part, r.entry, r.position + 1] = r.total
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), book)


def compress_vectors(
    vectors: DataFrame, keep: Sequence[str] = ("vec_id",), key: str = "vec_id", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: float = SCALE,
) -> tuple[DataFrame, Codebooks]:
    """``code`` (a byte for each part) and ``error`` (squared distance to what the code stands for) of each vector, and the codebooks.

    Components x count as floor(``scale`` * x). The first codebooks are the parts of the ``entries`` vectors with the smallest keys
    (null keys last; equal keys in the order of their vectors). Equal distances go to the lower entry number.
    ``keep`` names the columns to return beside the two, under their own names.

    Vectors that are null, empty, or hold null or non-finite components are left out, as are those of another length than
    the vector with the smallest key. Repeated rows are coded one by one. Without any vector the result has no rows and the
    codebooks are empty. Raises ValueError if the length can't be divided into ``parts``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry number must fit in a byte")
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = vectors.where((F.size(vector) > 0) & finite).select(
        F.col(key).alias("id"), F.struct(*keep).alias("kept"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v")
    )
    order = [F.asc_nulls_last("id"), "v"]
    length = used.orderBy(*order).select(F.size("v")).first()
    length = length[0] if length else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    used = used.where(F.size("v") == length)
    first = [r.v for r in used.orderBy(*order).limit(entries).select("v").collect()]
    history = np.array(first, np.float64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)[None]

    kept = used.schema["kept"].dataType.simpleString()
    bounds = ", ".join(f"{name} binary" for name, _ in Bounds.FIELDS)
    state = used.select("kept", "v")
    for turn in range(rounds if first else 0):
        task = _assign(spark.sparkContext.broadcast(history), turn > 0, last=False)
        state = staged(state.mapInArrow(task, f"kept {kept}, v array<int>, {bounds}"), "vector-codes")
        history = np.concatenate([history, _moved(state, history[-1].astype(np.int64)).astype(np.float64)[None]])
    codes = state.mapInArrow(_assign(spark.sparkContext.broadcast(history), bool(first) and rounds > 0, last=True), f"kept {kept}, code binary, error long")
    return staged(codes, "vector-codes").select("kept.*", "code", "error"), Codebooks(history[-1].astype(np.int64), scale)


__all__ = ["Bounds", "Codebooks", "compress_vectors", "squared_distances"]
