"""Language identification with hyperdimensional letter profiles.

Each letter has a random vector of +1 and -1. A run of three letters is their product after rotating them by
2, 1 and 0 places, so order counts; a text is the sum of its runs, and a language the sum of its texts. The
language whose vector has the highest cosine with that of a text is its prediction.

Letters are those of Unicode, lower-cased; whatever lies between words counts as one space.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
#: About how many labelled documents each language is learned from.
SAMPLE_PER_LANGUAGE = 400
#: Texts of fewer letters can have any cosine, whatever their language.
LEAST_LETTERS = 64
_SLICE_CHARS = 1 << 20
_SEEDS = 4096
UNKNOWN = "und"


@functools.lru_cache(maxsize=2)
def _letter_vectors(dimensions: int) -> np.ndarray:
    """Random signs for the space and for letters; code points a multiple of 4,096 apart share theirs."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_SEEDS, dimensions))


def _sliced(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of texts of about a million characters; longer ones come in parts that share two characters."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - 2), _SLICE_CHARS):
            part = text[at : at + _SLICE_CHARS + 2]
            if size and size + len(part) > _SLICE_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part)
    if rows:
        yield rows, parts


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The sum of letter-run vectors of each text, as rows; zeros where there is no letter."""
    out = np.zeros((len(texts), dimensions), np.float32)
    for rows, parts in _sliced([f" {t} " if t else "" for t in texts]):
        parts = [p.lower() for p in parts]
        text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = np.zeros(0x110000, bool)
        letter[points] = True
        seen = np.flatnonzero(letter)
        letter[seen] = [chr(c).isalpha() for c in seen]
        points = np.where(letter[points], points, 0)
        kept = np.ones(len(points), bool)
        kept[1:] = (points[1:] != 0) | (points[:-1] != 0) | (text[1:] != text[:-1])
        points, text = points[kept], text[kept]
        if len(points) < 3:
            continue
        seen = np.zeros(0x110000, np.int32)
        seen[points] = 1
        alphabet = np.flatnonzero(seen)
        seen[alphabet] = np.arange(len(alphabet))
        sign, n = seen[points].astype(np.int64), len(alphabet)
        run = (sign[:-2] * n + sign[1:-1]) * n + sign[2:]
        whole = text[:-2] == text[2:]
        run, text = run[whole], text[:-2][whole]
        if n**3 <= 1 << 22:
            counts = np.bincount(run, minlength=n**3)
            runs = np.flatnonzero(counts)
            counts[runs] = np.arange(len(runs))
            run = counts[run]
        else:
            runs, run = np.unique(run, return_inverse=True)
        letters = _letter_vectors(dimensions)[alphabet % _SEEDS]
        for first in range(0, len(runs), 1 << 14):
            part = runs[first : first + (1 << 14)]
            vectors = np.roll(letters, 2, 1)[part // (n * n)] * np.roll(letters, 1, 1)[part // n % n] * letters[part % n]
            vectors = vectors.astype(np.float32)
            here = (run >= first) & (run < first + len(part)) if len(runs) > len(part) else slice(None)
            for base in range(0, len(parts), 256):
                some = min(256, len(parts) - base)
                a, b = np.searchsorted(text[here], [base, base + some])
                of = (text[here][a:b] - base) * len(part) + run[here][a:b] - first
                table = np.bincount(of, minlength=some * len(part)).reshape(some, -1).astype(np.float32)
                np.add.at(out, np.array(rows[base : base + some]), table @ vectors)
    return out


def _training_rows(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of their ids: the same on every run."""
    counts = labelled.groupBy("lang").count().collect()
    share = F.create_map(*(F.lit(x) for lang, n in counts for x in (lang, min(1.0, per_language / n)))) if counts else F.lit(None)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return labelled.where(place < share[F.col("lang")]).select("lang", "text") if counts else labelled.select("lang", "text")


def learn_languages(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, dimensions: int = DIMENSIONS
) -> dict[str, np.ndarray]:
    """A vector of length one for each language in ``labelled`` (columns doc_id, text, lang; null languages are left out).

    Tasks send one summed vector for each language, so the driver gets a few kilobytes for each of them.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch.column("text").to_pylist(), dimensions)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            for lang, vector in zip(batch.column("lang").to_pylist(), vectors, strict=True):
                totals[lang] = totals.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(totals), pa.string()), "vector": pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64())),
        })

    rows = _training_rows(labelled.where("lang is not null"), per_language).mapInArrow(sums, "lang string, vector array<double>").collect()
    profiles: dict[str, np.ndarray] = {}
    for lang, vector in sorted(map(tuple, rows)):
        profiles[lang] = profiles.get(lang, 0) + np.array(vector)
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in profiles.items() if np.linalg.norm(v)}


def _judge(texts: list[str | None], names: list[str], profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
    vectors = text_vectors(texts, profiles.shape[1])
    lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = vectors @ profiles.T / np.maximum(length, 1)
    best = cosine.argmax(1)
    score = np.where(lettered, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0).astype(np.float64)
    return [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], score


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``lang_pred`` and ``score``, the cosine with that language from 0 to 1.

    ``lang_pred`` is "und", with score 0, where the text is null or has no letter, or no language was learned.
    Very short texts get the nearest language with a low score.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            lang, score = _judge(texts, names, matrix) if names else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score)], names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def keep_languages(docs: DataFrame, profiles: dict[str, np.ndarray], least: float = 0.2, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in a learned language with a cosine of at least ``least``.

    Texts of less than LEAST_LETTERS letters are too short to judge and stay if they have any. If no language was
    learned, nothing speaks against a text, so all that have a letter stay.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            letters = np.array([sum(1 for _ in islice(filter(str.isalpha, t or ""), LEAST_LETTERS)) for t in texts])
            known = _judge(texts, names, matrix)[1] >= least if names else True
            yield batch.filter(pa.array((letters > 0) & (known | (letters < LEAST_LETTERS))))

    return docs.mapInArrow(run, docs.schema)


__all__ = ["identify_language", "keep_languages", "learn_languages", "text_vectors"]
