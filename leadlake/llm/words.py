"""Words and hashed word sequences of many texts at once, as array operations on their UTF-8 bytes.

A word is a run of bytes other than the blank and the control characters tab to carriage return, so no
other white space of Unicode splits it. Hashes of words and of word sequences are polynomials modulo
2^64, taken from prefix sums: the hash of any stretch is one subtraction and one multiplication,
whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about so many bytes (a longer text is a slice of its own).
SLICE_BYTES = 1024 * 1024

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
# For words of letters and digits alone: these in ASCII, and all bytes of other characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of an odd base and of its inverse, modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, dtype=np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        have = _powers[base] = (tables[0], tables[1])
    return have


class Prefix:
    """Hashes of any stretch of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = _WORD_BASE):
        up, self._down = _power_table(base, len(values))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:len(values)], dtype=np.uint64, out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        part = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(part + (end - start).astype(np.uint64) * np.uint64(_BYTE_BASE))


@dataclass
class Texts:
    """A slice of texts: their joined bytes, where each text and each word starts and ends."""

    first: int           # index of the first text in its batch
    data: np.ndarray     # bytes
    offsets: np.ndarray  # byte where each text starts, then the end
    start: np.ndarray    # of every word
    end: np.ndarray
    words: np.ndarray    # index of each text's first word, then the number of words

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return Prefix(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE).hash(self.start, self.end)


def texts(column: pa.Array, inside: np.ndarray = _IS_WORD) -> Iterator[Texts]:
    """The slices of a string column; null is the empty text. ``inside`` marks the bytes that words consist of."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], inside)
        first = last


def _slice(first: int, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Texts:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Texts(first, data, offsets, start, end, np.searchsorted(start, offsets))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    have = 1
    out = values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:]) if len(out) > have else out[:0]
        have *= 2
    rest = width - have
    return out if not rest else np.minimum(out[:-rest], out[rest:]) if len(out) > rest else out[:0]


def groups(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[k] .. starts[k] + lengths[k] - 1`` of all k, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()), dtype=np.int64)


def joined(part: Texts, keep: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text with one blank between them: all bytes, and where each text starts.

    ``keep`` marks the words, ``kept`` has their number in each text.
    """
    start, size = part.start[keep], part.end[keep] - part.start[keep] + 1
    last = np.cumsum(kept)[kept > 0] - 1
    size[last] -= 1
    data = np.append(part.data, np.uint8(0x20))[groups(start, size)]
    ends = np.cumsum(size)
    blanks = np.ones(len(size), dtype=bool)
    blanks[last] = False
    data[ends[blanks] - 1] = 0x20
    return data, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])]
