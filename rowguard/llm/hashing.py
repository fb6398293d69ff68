"""Words and word sequences of whole texts as 64-bit hashes, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0xD6E8FEB86659FD93


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers 0 .. n - 1, or more, of an odd base and of its inverse, modulo 2 ** 64; the longest so far are kept."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 8, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[begin[i]:end[i]]`` for every i; equal sequences have equal hashes wherever they stand."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``data[begin[i]:end[i]]`` of every word, which don't overlap and are in order.

    Each byte is mixed with its place in the word before all are added, so that
    no pattern of bytes, however long, cancels out as it can in a polynomial.
    """
    if not len(begin):
        return np.zeros(0, np.uint64)
    place = np.arange(begin[0], len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    place <<= 8
    place |= data[begin[0] :]
    place += 1
    sums = np.zeros(len(place) + 1, np.uint64)
    for k in range(0, len(place), 1 << 14):  # some at a time, which stay in the processor's cache
        sums[k + 1 : k + 1 + (1 << 14)] = mix(place[k : k + (1 << 14)].view(np.uint64))
    np.cumsum(sums, out=sums)
    return mix(sums[end - begin[0]] - sums[begin - begin[0]] + (end - begin).astype(np.uint64))


class Words:
    """The words of some texts: hashes, and where each word and text lies."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        self.data = data
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = _SEPARATOR[data]
        fresh = np.zeros(len(data) + 1, bool)  # a text begins here
        fresh[edges] = True
        inside = ~gap[:-1]
        self.begin = np.flatnonzero(inside & (np.append(True, gap[:-2]) | fresh[:-1])) if len(data) else np.zeros(0, np.int64)
        self.end = np.flatnonzero(inside & (gap[1:] | fresh[1:])) + 1 if len(data) else np.zeros(0, np.int64)
        self.offsets = np.searchsorted(self.begin, edges)  # words before each text
        self.hashes = word_hashes(_LOWER[data] if lower else data, self.begin, self.end)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, first word) of every run of ``n`` words within a text."""
        fits = np.ones(len(self.hashes), bool)
        for k in range(1, n):
            last = self.offsets[1:] - k
            fits[last[last >= self.offsets[:-1]]] = False
        first = np.flatnonzero(fits)
        return span_hashes(self.hashes, first, first + n), first


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20, rows: int = 1000):
    """Parts of a batch with about ``size`` bytes of text in a column and ``rows`` rows at most; no row is cut."""
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        end = min(first + rows, max(first + 1, int(np.searchsorted(ends, before + size, side="right"))))
        yield batch.slice(first, end - first)
        first = end
