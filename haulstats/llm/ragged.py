"""Ragged arrays: variable-length rows stored in one flat array for vectorised NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. The bounds run from 0 to ``len(values)``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype=np.uint8) -> RaggedArray:
        """Reinterpret the bytes of an Arrow string or binary array as ``dtype``. The array must have no nulls."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def expand(self, row_indices: RaggedArray) -> RaggedArray:
        """Return ``row_indices`` with each index replaced by the values of that row of this array."""
        gathered = RaggedArray.from_binary(
            self.to_binary().take(row_indices.values), self.values.dtype
        )
        return RaggedArray(gathered.values, gathered.bounds[row_indices.bounds])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
