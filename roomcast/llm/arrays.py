"""Ragged NumPy arrays for processing batches of texts, words or tokens within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat buffer: row ``i`` is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, running_total(np.asarray(lengths, np.int64)))

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype: type = np.uint8) -> RaggedArray:
        lengths = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls.from_lengths(np.frombuffer(b"".join(rows), dtype), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which holds one weight per value."""
        if weights.dtype.kind == "f":
            return np.bincount(self.rows, weights, len(self)).astype(np.float64)
        return np.diff(running_total(weights)[self.offsets])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        value_indices = ranges(self.offsets[row_indices], self.lengths[row_indices])
        return RaggedArray(self.values[value_indices.values], value_indices.offsets)

    def spell(self, sequences: RaggedArray) -> RaggedArray:
        """Concatenate the rows selected by each sequence of row indices into one output row."""
        selected_rows = self.take(sequences.values)
        return RaggedArray(
            selected_rows.values, selected_rows.offsets[sequences.offsets]
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def running_total(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return one row of consecutive integers for each start and length."""
    offsets = running_total(lengths)
    return RaggedArray(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``budget``. An oversized row gets its own slice."""
    totals, start = running_total(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + budget, "right")) - 1
        )
        yield slice(start, end)
        start = end


def encode_composite_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode non-negative columns as one collision-free integer key per row."""
    codes = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            codes, uniques = pd.factorize(codes)
            key_range = len(uniques)
        codes = codes * radix + column
        key_range = key_range * radix
    return codes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, returning zero where the denominator is zero."""
    return np.where(denominator > 0, numerator / np.maximum(denominator, 1), 0.0)
