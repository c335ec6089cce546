"""Variable-length rows stored in a flat NumPy array, so kernels can be vectorised across rows."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given ``lengths``."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """View an Arrow binary column as ``dtype`` values. The column must not contain nulls."""
        array = _combine_chunks(array).cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, array: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of an Arrow column of numeric lists. The column must not contain nulls."""
        array = _combine_chunks(array)
        return cls.of_lengths(
            array.flatten().to_numpy(), array.value_lengths().to_numpy()
        )

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = self.offsets * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def room(self) -> np.ndarray:
        """Return the remaining row length at each value, including the value itself."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self, weights: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each row by a boolean mask."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return one row for each given slice of ``values``."""
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of positions in any span. Starts and ends must be sorted; spans may overlap."""
    bounds = np.maximum.accumulate(np.column_stack([starts, ends]).ravel())
    in_span = np.arange(len(bounds) + 1) % 2 == 1
    return np.repeat(in_span, np.diff(bounds, prepend=0, append=size))


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
