"""NumPy building blocks for the work that tasks do on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constants(count: int) -> np.ndarray:
    """A fixed sequence of unrelated odd 64-bit multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Running totals from 0: where each of several consecutive rows starts, then their end."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True where a run of rows that are equal in all ``columns`` begins."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of rows that are equal in all ``columns``."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def batches_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each, or hold one heavier row."""
    totals = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sliding_view(data: np.ndarray, dtype: str, beyond: int = 0) -> np.ndarray:
    """The value of type ``dtype`` that starts at each element, reading zeros past the end.

    ``beyond`` asks for so many more values after the last element.
    """
    padded = np.concatenate(
        [data, np.zeros(beyond + np.dtype(dtype).itemsize, data.dtype)]
    )
    padded = padded.astype(data.dtype, copy=False)
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(data.itemsize,))


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array, such as the bytes or the words of texts."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """The content of a string or binary column. A null is an empty row."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        """One row for each stretch of ``values``. Stretches may overlap."""
        offsets = sizes_to_offsets(sizes)
        copied = np.empty(offsets[-1], values.dtype)
        for part in batches_by_weight(sizes, 1 << 17):
            places = concat_ranges(starts[part], sizes[part])
            copied[offsets[part.start] : offsets[part.stop]] = values[places]
        return cls(copied, offsets)

    @classmethod
    def concatenate(cls, parts: list[RaggedArray]) -> RaggedArray:
        """The rows of one or more parts, in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in the given order."""
        starts = self.offsets[rows]
        return RaggedArray.cut(self.values, starts, self.offsets[rows + 1] - starts)

    def keep(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the values at which ``wanted`` is true."""
        places = np.flatnonzero(wanted)
        return RaggedArray(self.values[places], np.searchsorted(places, self.offsets))

    def row_sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the sum of ``amounts``, which holds one number for each value."""
        sums = np.zeros(len(self), np.result_type(amounts, np.int64))
        filled = np.flatnonzero(self.sizes)
        sums[filled] = np.add.reduceat(amounts, self.offsets[filled], dtype=sums.dtype)
        return sums

    def sorted(self) -> RaggedArray:
        """Each row in ascending order."""
        result = RaggedArray(self.values.copy(), self.offsets)
        for row in result:
            row.sort()
        return result

    def distinct(self) -> RaggedArray:
        """Each row as a sorted set."""
        ordered = self.sorted()
        heads = run_start_mask(ordered.values)
        heads[self.offsets[:-1][self.sizes > 0]] = True
        return ordered.keep(heads)

    def blocks(self, limit: int = 1 << 19) -> Iterator[RaggedArray]:
        """Consecutive groups of whole rows with about ``limit`` values; at least one group.

        Short rows count for more than their length, which bounds the rows of a group as well.
        """
        if not len(self):
            yield self
        for part in batches_by_weight(np.maximum(self.sizes, 16), limit):
            offsets = self.offsets[part.start : part.stop + 1]
            yield RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_binary(self) -> pa.Array:
        """An Arrow binary column with the bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_list(self) -> pa.Array:
        """An Arrow list column with the values of each row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def dictionary(self) -> tuple[RaggedArray, np.ndarray]:
        """The distinct rows in order of appearance, and the place of each row among them."""
        encoded = self.to_binary().dictionary_encode()
        rows = RaggedArray.from_arrow(encoded.dictionary, self.values.dtype.type)
        return rows, encoded.indices.to_numpy()
