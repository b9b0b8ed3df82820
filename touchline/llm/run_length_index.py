"""A searchable text in the form of its run-compressed Burrows-Wheeler transform.

Sorting all suffixes of a text and writing down the byte before each gives the transform; in repetitive text
equal bytes stand together, so it is kept as runs, each with the suffix at its first and its last row. That is
enough to walk through a query from right to left and know, at each place, how far the longest match with the text
reaches: while the text before the match goes on like the query, the match grows; else the walk goes on at the end of the
nearest run of the query's byte above or below, whichever shares more of what has been matched.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each place of ``text``, as one number."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), f"{order}u8", padded, 0, (1,)).astype(np.uint64)


def _words_before(text: np.ndarray) -> np.ndarray:
    """The eight bytes before each place of ``text`` and before its end, as one number whose lowest byte is the nearest."""
    return np.ndarray(len(text) + 1, ">u8", np.concatenate([np.zeros(8, np.uint8), text]), 0, (1,)).astype(np.uint64)


def _equal_bytes(x: np.ndarray) -> np.ndarray:
    """How many of the lowest bytes are zero."""
    low = x & (~x + np.uint64(1))
    return np.where(x == 0, 8, (np.frexp(low.astype(np.float64))[1] - 1) >> 3)


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of the suffixes in order. Zeros end the parts of ``text``; equal suffixes of two parts keep the parts' order."""
    key, ends = _words(text, ">"), np.flatnonzero(text == 0)
    whole = np.ones(len(text), bool)
    for back in range(8):
        at = ends[ends >= back] - back
        at = at[whole[at]]
        key[at] &= np.uint64((1 << 64) - (1 << 8 * (8 - back))) if back else np.uint64(0)
        whole[at] = False
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(len(text), bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | ~whole[order[1:]]
    rank = np.empty(len(text), np.int64)
    depth = 8
    slots = np.arange(len(text))
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    while True:
        single = new.copy()
        single[:-1] &= new[1:]
        slots = slots[~single]
        if not len(slots):
            return order
        here = order[slots]
        pair = (rank[here] << 32) | rank[here + depth]
        by = np.argsort(pair, kind="stable")
        here, pair = here[by], pair[by]
        order[slots] = here
        new = np.ones(len(slots), bool)
        new[1:] = pair[1:] != pair[:-1]
        rank[here] = np.maximum.accumulate(np.where(new, slots, 0))
        depth *= 2


class RunLengthIndex:
    """Index of some texts in UTF-8; ``most`` bounds the match lengths told apart."""

    def __init__(self, texts: list[np.ndarray], most: int):
        self.most = most
        text = np.concatenate([x for t in texts for x in (t + np.uint8(1), np.zeros(1, np.uint8))])
        suffixes = sorted_suffixes(text)
        before = np.where(suffixes > 0, text[suffixes - 1], 0).astype(np.uint8)
        starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        lengths = np.diff(np.append(starts, len(text)))
        runs, kinds = len(starts), before[starts]
        self.first, self.last = suffixes[starts], suffixes[starts + lengths - 1]
        self.run = np.empty(len(text), np.int32)
        self.run[suffixes] = np.repeat(np.arange(runs, dtype=np.int32), lengths)
        self.by_byte = np.sort(kinds.astype(np.int64) * runs + np.arange(runs))
        self.words, self.words_before = _words(text, "<"), _words_before(text)

    def _shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes the texts at a and at b share, at most ``most``."""
        out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        last = len(self.words) - 1
        while len(open_):
            x = self.words[np.minimum(a[open_] + out[open_], last)] ^ self.words[np.minimum(b[open_] + out[open_], last)]
            out[open_] += _equal_bytes(x)
            open_ = open_[(x == 0) & (out[open_] < most[open_])]
        return np.minimum(out, most)

    def matches(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of places in the queries that lie in ``data`` from ``begins`` to ``ends``: first place, end, and ``reach``.

        The longest match with the text from any place of a stretch ends at ``reach``, which is exact for matches shorter than ``most``.
        All queries move on together.
        """
        data = data + np.uint8(1)
        before, runs, out = _words_before(data), len(self.first), []
        begins, place = begins[ends > begins], ends[ends > begins]
        at, length = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        while len(place):
            # Go on at the nearest runs of the byte before this place.
            wanted, run = data[place - 1].astype(np.int64), self.run[at]
            k = np.searchsorted(self.by_byte, wanted * runs + run)
            below, above = self.by_byte[np.minimum(k, runs - 1)], self.by_byte[np.maximum(k - 1, 0)]
            is_below, is_above = below // runs == wanted, above // runs == wanted
            below, above = self.first[below % runs], self.last[above % runs]
            down = np.where(is_below, self._shared(at, below, np.where(is_below, length, 0)), -1)
            up = np.where(is_above, self._shared(at, above, np.where(is_above, length, 0)), -1)
            at, length = np.where(down > up, below, above), np.maximum(down, up)

            # Grow the match as far as text and query agree. A byte that the text lacks is a stretch of its own, without a match.
            none = length < 0
            grown, open_ = none.astype(np.int64), np.flatnonzero(~none)
            while len(open_):
                x = self.words_before[at[open_] - grown[open_]] ^ before[place[open_] - grown[open_]]
                grown[open_] += _equal_bytes(x)
                open_ = open_[(x == 0) & (place[open_] - grown[open_] > begins[open_])]
            grown = np.minimum(grown, place - begins)
            out.append((place - grown, place, place + length))
            place, at, length = place - grown, np.where(none, 0, at - grown), np.where(none, 0, np.minimum(length + grown, self.most))
            more = place > begins
            begins, place, at, length = begins[more], place[more], at[more], length[more]
        return tuple(map(np.concatenate, zip(*out, strict=True))) if out else (begins, begins, begins)


__all__ = ["RunLengthIndex", "sorted_suffixes"]
