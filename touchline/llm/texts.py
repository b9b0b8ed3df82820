"""Whole texts as byte arrays, and their words as 64-bit hashes, for code that runs in tasks.

A word is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z lower-cased.
UTF-8 keeps every byte of the latter at 0x80 or more, so words can be found byte by byte.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that one round of array work takes; scratch arrays are a few times eight times that.
SLICE_BYTES = 1 << 20
_PIECE = 1 << 18
_STEP = 0x9E3779B97F4A7C15
#: First and last code points of scripts without spaces between words: Thai and Lao, Tibetan, Burmese, Khmer, Tai and
#: New Tai Lue, Khmer signs, Tai Tham, Japanese and Chinese with their punctuation, Yi, and further Chinese characters.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x19E0, 0x19FF), (0x1A20, 0x1AAF),
    (0x2E80, 0x312F), (0x31A0, 0x4DBF), (0x4E00, 0x9FFF), (0xA000, 0xA4CF), (0xF900, 0xFAFF), (0xFF01, 0xFF0F), (0xFF61, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF),
)
_BORDERS = np.array([border for first, last in UNSPACED for border in (first, last + 1)])


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if ends is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``most`` bytes each, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _folding() -> np.ndarray:
    fold = np.zeros(256, np.uint8)
    fold[128:] = np.arange(128, 256)
    for first, last in (("0", "9"), ("a", "z")):
        fold[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    fold[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return fold


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    factors = np.full((2, n + 1), 1, np.uint64)
    factors[:, 1:] = np.array([[_STEP], [pow(_STEP, -1, 2**64)]], np.uint64)
    return tuple(np.cumprod(factors, 1, np.uint64))


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each character of the scripts in UNSPACED."""
    begins, ends = [], []
    for size, least in ((3, 0xE0), (4, 0xF0)):
        at = np.flatnonzero((data >= least) & (data < least + (16 if size == 3 else 8)))
        at = at[at + size <= len(data)]
        point = data[at].astype(np.int32) & (0x7F >> size)
        for k in range(1, size):
            point = point << 6 | data[at + k] & 0x3F
        # A point lies in a range if it is past an odd number of borders.
        at = at[np.searchsorted(_BORDERS, point, "right") % 2 == 1]
        begins.append(at)
        ends.append(at + size)
    return np.concatenate(begins), np.concatenate(ends)


class Words:
    """The words of some texts: hash, first byte and end of each, and where each text's words begin.

    With ``characters``, each character of a script that puts no spaces between words is a word of its own.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, characters: bool = False):
        self.folded = _folding()[data]
        inside = self.folded != 0
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[1:-1] |= inside[1:] != inside[:-1]
        if characters:
            for edges in _unspaced(data):
                cut[edges] = True
        marks = np.flatnonzero(cut)
        self.starts = marks[:-1][inside[marks[:-1]]] if len(data) else np.zeros(0, np.int64)
        self.ends = marks[1:][inside[marks[:-1]]] if len(data) else np.zeros(0, np.int64)
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self) -> np.ndarray:
        """A sum of bytes times powers for each word, from running sums, a piece of whole words at a time."""
        out, i = np.empty(len(self.starts), np.uint64), 0
        while i < len(self.starts):
            begin = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, begin + _PIECE, "right")))
            end = self.ends[j - 1]
            powers, inverses = _powers(_PIECE if end - begin <= _PIECE else int(end - begin))
            total = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(self.folded[begin:end] * powers[: end - begin], dtype=np.uint64, out=total[1:])
            a, b = self.starts[i:j] - begin, self.ends[i:j] - begin
            out[i:j] = mix((total[b] - total[a]) * inverses[a] + (b - a).astype(np.uint64))
            i = j
        return out

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``size`` words within a text, and the number of its first word."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.hashes[:count].copy()
        for k in range(1, size):
            total = total * np.uint64(_STEP) + self.hashes[k : k + count]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text[:count] == text[size - 1 :])
        return mix(total[at]), at

    def joined(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Two hashes of the words from each begin to its end, as a row of two."""
        powers, inverses = _powers(1 << max(16, int(len(self.hashes)).bit_length()))
        out = np.empty((len(begins), 2), np.uint64)
        for k, words in enumerate((self.hashes, mix(self.hashes + np.uint64(_STEP)))):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)], dtype=np.uint64)])
            out[:, k] = mix((total[ends] - total[begins]) * inverses[begins] + (ends - begins).astype(np.uint64))
        return out

    def spelled(self, i: int, j: int) -> bytes:
        """Words i to j - 1 with single spaces between."""
        return b" ".join(self.folded[a:b].tobytes() for a, b in zip(self.starts[i:j], self.ends[i:j], strict=True))


__all__ = ["SLICE_BYTES", "Words", "byte_view", "mix", "slices"]
