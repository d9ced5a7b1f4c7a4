"""Words of whole texts as numpy arrays, for tasks that work on Arrow batches.

A word is a maximal run of bytes other than space and the control characters 9 to 13.
Hashes are 64-bit: a polynomial over the word's bytes, taken from one running sum over
the buffer, so that the cost per byte is a few vector operations whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which keeps the arrays in cache.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits: parts words where punctuation does not matter.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd ``base`` modulo 2**64, and their inverses."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        room = max(size, 2 * SLICE_BYTES)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(room, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        known = _powers[base] = (tables[0], tables[1])
    return known[0][:size], known[1][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them can serve as a sort key."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def run_hashes(hashes: np.ndarray, length: int, base: int = _WORD_BASE) -> np.ndarray:
    """A hash of each run of ``length`` consecutive hashes, one per starting position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    power, inverse = powers(base, len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power, out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * inverse[:n])


@dataclass
class Words:
    """The words of consecutive texts: ``first[i]`` to ``first[i + 1]`` are those of text i."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def runs_inside(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each starting position lie in one text."""
        n = max(len(self.hashes) - length + 1, 0)
        inside = np.ones(n, dtype=bool)
        for back in range(1, length):
            at = self.first[1:-1] - back
            inside[at[(at >= 0) & (at < n)]] = False
        return inside


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = _SEPARATOR) -> Words:
    """Find and hash the words of the texts in ``data`` that begin at ``offsets``.

    ``lower`` turns A to Z into lower case; ``separators`` tells for each byte whether it parts words.
    """
    if lower:
        data = _LOWER[data]
    n = len(data)
    edge = np.ones(n + 1, dtype=bool)
    edge[1:n] = separators[data[:-1]]
    edge[offsets] = True
    word = ~separators[data]
    start = np.flatnonzero(word & edge[:n])
    after = np.ones(n + 1, dtype=bool)
    after[:n] = ~word
    after[offsets] = True
    end = np.flatnonzero(word & after[1:]) + 1
    power, inverse = powers(_BASE, max(n, 1))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * inverse[start])
    return Words(data, np.searchsorted(start, offsets), start, end, hashes)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into slices: first row, UTF-8 bytes, offsets (one more than texts).

    A null is an empty text.  A text is never cut, so one very long text is a slice.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop
