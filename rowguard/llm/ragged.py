"""Rows of different lengths kept as one flat numpy array and its offsets."""

from __future__ import annotations

import numpy as np


def starts(lengths: np.ndarray) -> np.ndarray:
    """Offsets of rows with these lengths: one more than there are rows, from 0."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def span_positions(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``begin[i] .. begin[i] + lengths[i] - 1`` of every span, one after another."""
    offsets = starts(lengths)
    return np.repeat(begin - offsets[:-1], lengths) + np.arange(offsets[-1])


def take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows, in the order given and repeats included, as (values, offsets)."""
    begin = offsets[rows]
    lengths = offsets[rows + 1] - begin
    return values[span_positions(begin, lengths)], starts(lengths)


def binary_column(values: np.ndarray, offsets: np.ndarray):
    """An Arrow binary column with each row's values as little-endian bytes."""
    import pyarrow as pa

    size = values.dtype.itemsize
    kind = pa.large_binary()
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets * size), pa.py_buffer(np.ascontiguousarray(values))]
    )
