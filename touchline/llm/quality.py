"""Document quality from a small convolutional network over bytes.

Filters seven bytes wide slide over the whole text. The text is taken in chunks that overlap by six bytes, so
every position is seen once; each chunk keeps the strongest answer of each filter, and the mean over
chunks goes through a logistic unit. Since a filter sees single bytes, it is a table of weights for each
place in its width and each byte value, and a convolution is seven table look-ups and a sum.

Training runs in numpy on a bounded sample of labelled documents; scoring runs in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import byte_view

WIDTH = 7
FILTERS = 8
CHUNK = 256
#: Labelled documents to learn from, and bytes of all their texts, on average; long texts make them fewer.
TRAINING_DOCUMENTS = 3000
TRAINING_BYTES = 32 << 20
_CHUNKS_AT_ONCE = 64


@dataclass
class QualityModel:
    """``tables``: width x 256 x filters; ``bias``: filters; ``weights``: filters and a constant."""

    tables: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter at each of the CHUNK places of each row of ``chunks``."""
        chunks = chunks.astype(np.intp)
        total = self.tables[0].take(chunks[:, :CHUNK], 0)
        for k in range(1, WIDTH):
            total += self.tables[k].take(chunks[:, k : k + CHUNK], 0)
        return total

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place and the value of each filter's strongest answer in each row of ``chunks``."""
        at, best = np.empty((len(chunks), FILTERS), np.intp), np.empty((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), _CHUNKS_AT_ONCE):
            answers = self.answers(chunks[i : i + _CHUNKS_AT_ONCE])
            at[i : i + _CHUNKS_AT_ONCE], best[i : i + _CHUNKS_AT_ONCE] = answers.argmax(1), answers.max(1)
        return at, best

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights[:-1] + self.weights[-1], -30, 30)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality for each text."""
        rows = len(offsets) - 1
        count = np.maximum(1, -(-np.diff(offsets) // CHUNK))
        text = np.repeat(np.arange(rows), count)
        starts = offsets[text] + CHUNK * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        totals = np.zeros((rows, FILTERS))
        for i in range(0, len(text), _CHUNKS_AT_ONCE):
            some = slice(i, i + _CHUNKS_AT_ONCE)
            answers = self.answers(chunk_bytes(data, starts[some], offsets[text[some] + 1])).max(1)
            np.add.at(totals, text[some], np.maximum(answers + self.bias, 0))
        return self.combine(totals / count[:, None])


def chunk_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of bytes for each chunk, long enough for the filters' last place; zeros after the text's end."""
    size = CHUNK + WIDTH - 1
    out = np.zeros((len(starts), size), np.uint8)
    whole = starts + size <= ends
    if whole.any():
        out[whole] = np.lib.stride_tricks.sliding_window_view(data, size)[starts[whole]]
    for row in np.flatnonzero(~whole):
        out[row, : ends[row] - starts[row]] = data[starts[row] : ends[row]]
    return out


def train(examples: list[tuple[int, list[bytes]]], epochs: int = 14, seed: int = 3) -> QualityModel:
    """Learn from (label, chunks) pairs by gradient descent; chunks are at most CHUNK + WIDTH - 1 bytes."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        np.concatenate([np.where(np.arange(FILTERS) % 2, 1.0, -1.0), [0.0]]),
    )
    labels = np.array([y for y, _ in examples], float)
    if not len(labels) or labels.min() == labels.max():
        model.weights = np.array([0.0] * FILTERS + [20.0 * (labels.mean() - 0.5) if len(labels) else 0.0])
        return model
    size = CHUNK + WIDTH - 1
    chunks = np.zeros((sum(len(c) for _, c in examples), size), np.uint8)
    for row, chunk in enumerate(c for _, own in examples for c in own):
        chunks[row, : len(chunk)] = np.frombuffer(chunk, np.uint8)
    counts = np.array([len(c) for _, c in examples])
    begins = np.concatenate([[0], np.cumsum(counts)])
    params = [model.tables, model.bias, model.weights]
    steps, squares, t = [np.zeros(p.shape) for p in params], [np.zeros(p.shape) for p in params], 0
    places, filters = np.arange(WIDTH), np.arange(FILTERS)
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // 64)):
            rows = np.concatenate([np.arange(begins[i], begins[i + 1]) for i in batch])
            of, share = np.repeat(np.arange(len(batch)), counts[batch]), 1 / counts[batch]
            data = chunks[rows]
            at, raw = model.strongest(data)
            raw += model.bias
            pooled = np.zeros((len(batch), FILTERS))
            np.add.at(pooled, of, np.maximum(raw, 0) * share[of, None])
            wrong = (model.combine(pooled) - labels[batch]) / len(batch)
            back = (wrong * share)[of, None] * model.weights[:-1] * np.where(raw > 0, 1.0, 0.01)
            seen = data[np.arange(len(rows))[:, None, None], at[:, :, None] + places]
            flat = (places * 256 + seen) * FILTERS + filters[None, :, None]
            tables = np.bincount(flat.ravel(), np.repeat(back.ravel(), WIDTH), WIDTH * 256 * FILTERS).reshape(model.tables.shape)
            slopes = [tables + 1e-5 * model.tables, back.sum(0), np.append(wrong @ pooled, wrong.sum())]
            t, rate = t + 1, 0.02 * (1 - epoch / epochs)
            for p, g, m, v in zip(params, slopes, steps, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)).astype(p.dtype)
    return model


def training_examples(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[tuple[int, list[bytes]]]:
    """About ``documents`` labelled texts, chosen by a hash of their ids, as all the chunks that scoring would read.

    ``labels`` has doc_id and label (0 or 1). The ids chosen are few, so they are broadcast. Where their texts
    hold more than TRAINING_BYTES, fewer of them are taken, each still whole.
    """
    total = labels.where("label is not null").count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = min(1.0, documents / max(total, 1))
    chosen = labels.where("label is not null").where(place < share).select("doc_id", F.col("label").cast("int"), place.alias("place"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > TRAINING_BYTES:
        texts = texts.where(F.col("place") < share * TRAINING_BYTES / size)

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            out = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                out.append([data[s : min(b, s + CHUNK + WIDTH - 1)].tobytes() for s in range(a, max(b, a + 1), CHUNK)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.list_(pa.binary()))], names=["doc_id", "label", "chunks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(chunked, f"doc_id {kind}, label int, chunks array<binary>")
    return [(r.label, [bytes(c) for c in r.chunks]) for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.label))]


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``score``, the probability of good quality.

    Null and empty texts get the score of a text that no filter answers to. Texts are read whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(*byte_view(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


__all__ = ["QualityModel", "score_quality", "train", "training_examples"]
