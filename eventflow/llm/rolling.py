"""Window hashes over long token sequences, and the positions that anchor repeats.

Comparing all windows of a corpus would shuffle many times its size.  Instead,
each window of ``window`` tokens is anchored at one short gram inside it: the
one with the smallest hash (a minimizer).  The choice depends on the window's
tokens alone, so equal windows have equal grams at equal offsets, and only
windows whose grams occur more than once need a closer look.  About one
position in ``(window - gram) / 2`` is an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Tokens hashed at a time; anchors carry their position in as many low bits.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.full(CHUNK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(CHUNK, pow(_BASE, -1, 1 << 64), np.uint64))


class Hasher:
    """Hashes any range of up to ``CHUNK`` tokens from one running sum."""

    def __init__(self, tokens: np.ndarray):
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _POWERS[: len(tokens)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[ends] - self.sums[starts]) * _INVERSE[starts])

    def windows(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return self._mixed((self.sums[length:] - self.sums[:n]) * _INVERSE[:n])

    @staticmethod
    def _mixed(h: np.ndarray) -> np.ndarray:
        h ^= h >> np.uint64(32)
        h *= _MIX
        h ^= h >> np.uint64(32)
        return h


class Anchors(NamedTuple):
    """Anchored runs of windows: the document's number, the gram's hash and
    position, the first and the last window start that it anchors, a hash of
    all tokens those windows cover, and the hashes of longer grams around it."""

    doc: np.ndarray
    gram: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    passage: np.ndarray
    longer: list[np.ndarray]


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    size, low = 1, values
    while size * 2 <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(values) - span + 1], low[span - size :]) if size < span else low


def _chunks(texts: Iterable[np.ndarray], window: int) -> Iterator[tuple[list, list]]:
    """Whole documents, or overlapping pieces of long ones, up to ``CHUNK`` tokens together."""
    pieces, held = [], 0
    for doc, tokens in enumerate(texts):
        for base in range(0, len(tokens) - window + 1, CHUNK // 4 - window + 1):
            piece = tokens[base : base + CHUNK // 4]
            if held + len(piece) > CHUNK // 2:
                yield pieces
                pieces, held = [], 0
            pieces.append((doc, base, piece))
            held += len(piece)
    if pieces:
        yield pieces


def anchors(texts: Iterable[np.ndarray], window: int, gram: int, longer: Sequence[int] = ()) -> Iterator[Anchors]:
    """The anchors of every window in sequences of 64-bit tokens.

    ``longer`` lists rising lengths, up to half the window, to which each gram
    is extended: to the right where the window has room for it, else to the
    left.  A run whose windows differ in that is split in two, so equal windows
    have equal grams of every length.
    """
    for pieces in _chunks(texts, window):
        doc, base = (np.array([p[i] for p in pieces]) for i in (0, 1))
        ends = np.cumsum([len(p[2]) for p in pieces])
        hasher = Hasher(np.concatenate([p[2] for p in pieces]))
        grams = hasher.windows(gram)
        mask = np.uint64(CHUNK - 1)
        low = _sliding_min((grams & ~mask) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
        end_of = np.repeat(ends, np.diff(ends, prepend=0))
        starts = np.flatnonzero(np.arange(window, len(low) + window) <= end_of[: len(low)])
        at = (low[starts] & mask).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        at = at[new]
        begin, size, places = at, gram, []
        for length in longer:
            fits = begin + length - window
            right, left = np.flatnonzero(last >= fits), np.flatnonzero(first < fits)
            run = np.concatenate([right, left])
            first, last = (
                np.concatenate([np.maximum(first, fits)[right], first[left]]),
                np.concatenate([last[right], np.minimum(last, fits - 1)[left]]),
            )
            begin = np.concatenate([begin[right], begin[left] + size - length])
            at, size, places = at[run], length, [p[run] for p in places] + [begin]
        piece = np.searchsorted(ends, at, "right")
        shift = base[piece] - (ends[piece] - np.diff(ends, prepend=0)[piece])
        yield Anchors(
            doc[piece], grams[at].view(np.int64), at + shift, first + shift, last + shift,
            hasher.ranges(first, last + window).view(np.int64),
            [hasher.ranges(p, p + n).view(np.int64) for p, n in zip(places, longer)],
        )


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open ranges cover together; touching ranges join."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]
