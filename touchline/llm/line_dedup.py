"""Passages that many documents share, removed line by line.

A line's words, lower-cased and without punctuation, give its digest. A short line says little by itself, so its digest
takes in the lines after it, until it has WORDS words or the text ends. Of all lines with one digest in the
corpus the earliest stays, by document id and place; the others are cut out of their texts. Offsets are those of
the original text in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.texts import Words, byte_view, slices


#: Words of a digest. Characters of scripts without spaces count as words.
WORDS = 5


def _lines(least_words: int, unit: bytes):
    """A task that lists the lines of texts: row, place and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(2))
            for i, j in slices(offsets):
                part = data[offsets[i] : offsets[j]]
                ends = np.flatnonzero(part == ord("\n")) + 1
                if unit == b"\n\n":
                    ends = ends[1:][np.diff(ends) == 1]
                cuts = np.unique(np.concatenate([offsets[i : j + 1] - offsets[i], ends]))
                words = Words(part, offsets[i : j + 1] - offsets[i], characters=True)
                first = np.searchsorted(words.starts, cuts)
                long = np.flatnonzero(np.diff(first) >= least_words)
                row = np.searchsorted(offsets, cuts[long] + offsets[i], "right") - 1
                # The border after which a line has enough words, or that of its text.
                until = np.minimum(np.maximum(np.searchsorted(first, first[long] + WORDS), long + 1), np.searchsorted(cuts, offsets[row + 1] - offsets[i]))
                digests = words.joined(first[long], first[until]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                        pa.array(cuts[long] + offsets[i] - offsets[row]), pa.array(cuts[long + 1] + offsets[i] - offsets[row]),
                        pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    ],
                    names=["id", "text_hash", "begin", "end", "h1", "h2"],
                )

    return run


def repeated_lines(docs: DataFrame, least_words: int = 1, unit: str = "line", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and the sorted ``spans`` (begin, end) to cut, for each document that has any.

    Rows are told apart by id and text, so rows that repeat both count as one document. A null id ranks first.
    ``unit`` is "line" or "paragraph" (up to an empty line). Those of fewer than ``least_words`` words stay however
    common they are; by default only those without a word.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    schema = f"id {kind}, text_hash long, begin long, end long, h1 long, h2 long"
    lines = staged(rows.mapInArrow(_lines(least_words, {"line": b"\n", "paragraph": b"\n\n"}[unit]), schema), "lines")
    place = F.struct("id", "text_hash", "begin")
    firsts = lines.groupBy("h1", "h2").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last")
    later = lines.join(firsts.select("h1", "h2", "kept"), ["h1", "h2"]).where(place != F.col("kept")).select("id", "text_hash", "begin", "end").distinct()
    return later.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def _cut(column: int, spans: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            for row, cuts in enumerate(batch.column(spans).to_pylist()):
                if cuts:
                    raw, at, kept = texts[row].encode(), 0, []
                    for cut in cuts:
                        kept.append(raw[at : cut["begin"]])
                        at = cut["end"]
                    texts[row] = b"".join([*kept, raw[at:]]).decode()
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return run


def remove_repeated_lines(
    docs: DataFrame, least_words: int = 1, unit: str = "line", key: str = "doc_id", text: str = "text", spans: str | None = None
) -> DataFrame:
    """``docs`` with every line cut from ``text`` that stands earlier in the corpus; other columns stay as they are.

    ``spans`` names a further column for what was cut, an empty list where nothing was; it must be new. Null
    and empty texts stay. A text made only of repeated lines becomes empty.
    """
    held = "_cut_spans"
    while held in docs.columns:
        held += "_"
    found = repeated_lines(docs, least_words, unit, key, text).toDF("_cut_id", "_cut_hash", held)
    match = docs[key].eqNullSafe(found["_cut_id"]) & (F.xxhash64(docs[text]) == found["_cut_hash"])
    joined = docs.join(found, match, "left").select(*(docs[c] for c in docs.columns), found[held])
    cut = joined.mapInArrow(_cut(docs.columns.index(text), len(docs.columns)), joined.schema)
    if spans:
        empty = F.array().cast(joined.schema[held].dataType)
        return cut.withColumn(spans, F.coalesce(held, empty)).drop(held)
    return cut.drop(held)


__all__ = ["remove_repeated_lines", "repeated_lines"]
