"""Long strings that stand more than once in a corpus, removed byte for byte.

Every string of LENGTH bytes that starts earlier (in a document with a smaller key, or further left in the same one)
is found exactly. The work is cut so that only text that can repeat is moved and indexed:

1. Each LENGTH-byte window has an anchor, its 16-byte piece with the smallest hash. Equal windows have equal
   anchors, so a window whose anchor stands nowhere earlier is new. Neighbouring windows share anchors.
2. Text whose anchor stood earlier becomes a query; the place where the anchor first stood becomes reference text.
   References are dealt over shards by document, and each query goes to the shard of its reference. Shards with many
   queries are split, each part with a copy of the reference text.
3. A shard builds a run-length index of its reference text and streams the queries through it. Windows that match over
   their whole length are repeats.
4. A window that differs from the reference can still equal a third text with the same anchor. These few go to their
   anchors' tasks and are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.run_length_index import RunLengthIndex
from touchline.llm.storage import staged
from touchline.llm.texts import byte_view, slices

LENGTH = 100
#: Bytes of reference text in a shard, and of queries in a part of it.
SHARD_BYTES = 1 << 20
PART_BYTES = 8 << 20
_PIECE = 16
_SLICE = 1 << 19
_QUERY = 512


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes, the place and the hash of its anchor, the leftmost of equal ones.

    Places have 24 bits, so ``data`` must be under 16 MiB; longer text is taken in slices.
    """
    count = len(data) - _PIECE + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64)
    hashes = words[:count] * np.uint64(0x9E3779B97F4A7C15) + words[8 : 8 + count] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    least = (hashes & np.uint64(~0xFFFFFF & (2**64 - 1))) | np.arange(count, dtype=np.uint64)
    span, wanted = 1, length - _PIECE + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[: span - wanted], least[wanted - span :])
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    return at, hashes[at]


def _anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window's anchor, for text of any size."""
    parts = [anchors(data[at : at + _SLICE + length - 1], length)[1] for at in range(0, len(data) - length + 1, _SLICE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor: row, first window's place in its text, number of windows, hash."""
    for begin in range(0, max(0, len(data) - length + 1), _SLICE):
        at, hashes = anchors(data[begin : begin + _SLICE + length - 1], length)
        first = np.arange(begin, begin + len(at))
        row = np.searchsorted(offsets, first, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
        starts = np.flatnonzero(new)
        # Windows that reach into the next text are none.
        ends = np.minimum(np.append(starts[1:], len(at)) + begin, offsets[row[starts] + 1] - length + 1)
        count = ends - first[starts]
        some = count > 0
        starts = starts[some]
        yield row[starts], first[starts] - offsets[row[starts]], count[some], hashes[starts].view(np.int64)


def _list_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for row, begin, count, hashes in _runs(data, offsets, length):
                columns = [pa.array(hashes), batch.column(0).take(pa.array(row)), pa.array(begin), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "id", "begin", "n"])

    return run


def _pieces(length: int):
    """A task that cuts the wanted windows out of each text, neighbouring ones in one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column("text"))
            out, size = [], 0
            for row, uses in enumerate(batch.column("uses")):
                for use in uses.as_py():
                    spans = np.array([(s["begin"], s["begin"] + s["n"]) for s in use["spans"]])
                    new = np.ones(len(spans), bool)
                    new[1:] = spans[1:, 0] > np.maximum.accumulate(spans[:, 1])[:-1]
                    for begin, end in zip(spans[new, 0], np.maximum.reduceat(spans[:, 1], np.flatnonzero(new)), strict=True):
                        piece = data[offsets[row] + begin : min(offsets[row] + end + length - 1, offsets[row + 1])].tobytes()
                        out.append((use["shard"], use["part"], use["query"], batch.column("id")[row].as_py(), int(begin), piece))
                        size += len(piece)
                if size > 4 << 20 or row == len(batch) - 1:
                    names = ["shard", "part", "query", "id", "begin", "text"]
                    kinds = [pa.int64(), pa.int64(), pa.bool_(), batch.schema.field("id").type, pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 6, kinds)], names=names)
                    out, size = [], 0

    return run


def _found(index: RunLengthIndex, data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """At which places of some texts a window begins that stands in the index."""
    cuts = [np.arange(a, max(a + 1, b - length + 1), _QUERY) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    ends = np.repeat(offsets[1:], [len(c) for c in cuts])
    cuts = np.concatenate(cuts)
    first, end, reach = index.matches(data, cuts, np.minimum(cuts + _QUERY + length - 1, ends))
    end = np.minimum(end, reach - length + 1)
    some = end > first
    size = len(data) + 1
    return np.cumsum(np.bincount(first[some], minlength=size) - np.bincount(end[some], minlength=size))[:-1] > 0


def _search(length: int):
    """A task that indexes the reference text of a part, streams its queries, and reports repeats and open cases.

    The rows of a part follow each other, references first. An open case has the anchor, an id, a place and its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, references, queries, size, index = None, [], [], 0, None

        def answer(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(text) for _, _, text in queries])
            for i, j in slices(np.concatenate([[0], np.cumsum(sizes)])):
                own, begins, texts = zip(*queries[i:j], strict=True)
                raw, offsets = b"".join(texts), np.concatenate([[0], np.cumsum(sizes[i:j])])
                data = np.frombuffer(raw, np.uint8)
                found = _found(index, data, offsets, length)
                hashes = np.zeros(len(data), np.uint64)
                hashes[: max(0, len(data) - length + 1)] = _anchor_hashes(data, length)
                hashes[found] = 0
                # Neighbouring windows stay together if they have the same answer and, where it is open, the same anchor.
                row = np.repeat(np.arange(j - i), sizes[i:j])
                window = np.arange(len(data)) <= offsets[row + 1] - length
                new = np.ones(len(data) + 1, bool)
                new[1:-1] = (hashes[1:] != hashes[:-1]) | (found[1:] != found[:-1]) | (window[1:] != window[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                first, end = first[:-1][window[first[:-1]]], first[1:][window[first[:-1]]] + length - 1
                row, known = row[first], found[first]
                shift = np.array(begins)[row] - offsets[row]
                open_texts = [None if k else raw[a:b] for k, a, b in zip(known.tolist(), first.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, kind).take(pa.array(row)), pa.array(first + shift), pa.array(end + shift),
                        pa.array(hashes[first].view(np.int64), mask=known), pa.array(open_texts, pa.binary()),
                    ],
                    names=["id", "begin", "end", "anchor", "text"],
                )

        for batch in batches:
            kind = batch.schema.field("id").type
            for row in batch.to_pylist():
                if (row["shard"], row["part"]) != part or size > PART_BYTES:
                    if queries:
                        yield from answer(kind)
                    queries, size = [], 0
                    if (row["shard"], row["part"]) != part:
                        part, references, index = (row["shard"], row["part"]), [], None
                if not row["query"]:
                    references.append(np.frombuffer(row["text"], np.uint8))
                    continue
                if index is None:
                    index, references = RunLengthIndex(references, length), []
                queries.append((row["id"], row["begin"], row["text"]))
                size += len(row["text"])
        if queries:
            yield from answer(kind)

    return run


def _compare(length: int):
    """A task that compares the open cases of each anchor with each other; they come in order of their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, set()
        for batch in batches:
            ids, begins, ends = [], [], []
            for row in batch.to_pylist():
                if row["anchor"] != anchor:
                    anchor, seen = row["anchor"], set()
                text = row["text"]
                for k in range(len(text) - length + 1):
                    digest = hashlib.blake2b(text[k : k + length], digest_size=16).digest()
                    if digest in seen:
                        ids.append(row["id"])
                        begins.append(row["begin"] + k)
                        ends.append(row["begin"] + k + length)
                    else:
                        seen.add(digest)
            kind = batch.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())], names=["id", "begin", "end"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``begin`` and ``end`` of text that repeats earlier text, in UTF-8 bytes; spans may overlap.

    Rows without a key take no part. Rows that share a key count as one document, so they don't repeat each other.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    listed = source.mapInArrow(_list_anchors(length), f"anchor long, id {kind}, begin long, n long")
    order = Window.partitionBy("anchor").orderBy("id", "begin")
    first = F.first(F.struct("id", "begin", "n")).over(order)
    later = listed.withColumn("first", first).where("id != first.id or begin != first.begin")
    later = staged(later.select("id", "begin", "n", "first"), "anchors")

    size = later.agg(F.sum("n")).first()[0] or 0
    shard = F.pmod(F.xxhash64("first.id"), F.lit(max(1, size // SHARD_BYTES)))
    queries = later.select("id", "begin", "n", shard.alias("shard"))
    parts = queries.groupBy("shard").agg(F.ceil(F.sum("n") / PART_BYTES).alias("parts"))
    queries = queries.join(parts, "shard").select("id", "begin", "n", "shard", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("query"))
    references = later.select("first.*", shard.alias("shard")).distinct().join(parts, "shard")
    references = references.select("id", "begin", "n", "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("query"))
    uses = queries.union(references).groupBy("id", "shard", "part", "query").agg(F.sort_array(F.collect_list(F.struct("begin", "n"))).alias("spans"))
    uses = uses.groupBy("id").agg(F.collect_list(F.struct("shard", "part", "query", "spans")).alias("uses"))

    pieces = source.join(uses, "id").mapInArrow(_pieces(length), f"shard long, part long, query boolean, id {kind}, begin long, text binary")
    pieces = pieces.repartition("shard", "part").sortWithinPartitions("shard", "part", "query", "id", "begin")
    found = staged(pieces.mapInArrow(_search(length), f"id {kind}, begin long, end long, anchor long, text binary"), "matches")
    open_cases = found.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor", "id", "begin")
    return found.where("anchor is null").select("id", "begin", "end").union(open_cases.select("anchor", "id", "begin", "text").mapInArrow(_compare(length), f"id {kind}, begin long, end long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, size, bytes and runs removed, and what is left."""
    for batch in batches:
        data, offsets = byte_view(batch.column(1))
        rows = []
        for row, spans in enumerate(batch.column(2).to_pylist()):
            text, kept, at, removed, runs = data[offsets[row] : offsets[row + 1]], [], 0, 0, 0
            last = -1
            for span in spans or ():
                begin, end = min(span["begin"], len(text)), min(span["end"], len(text))
                if begin > last:
                    runs += begin < end
                    kept.append(text[at:begin].tobytes())
                removed += max(0, end - max(begin, at))
                at = last = max(at, end)
            rows.append((len(text), removed, runs, b"".join([*kept, text[at:].tobytes()])))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left, joined.

    ``kept`` is binary, since a cut can fall inside a character. Null counts as empty; texts shorter than ``length``
    and rows without a key stay whole.
    """
    kind = docs.schema[key].dataType.simpleString()
    spans = repeated_spans(docs, length, key, text).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(spans, "id", "left")
    out = rows.mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", key)


__all__ = ["anchors", "remove_repeated_bytes", "repeated_spans"]
