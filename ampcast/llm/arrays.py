"""Array helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier, the golden ratio in 64 bits, and its inverse modulo 2**64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
# What a row is taken to cost beside its text, so that empty texts fill a slice too.
_ROW_BYTES = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, to bound working memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_cost(lengths + _ROW_BYTES, size):
            yield batch.slice(start, stop - start)
        # Arrow keeps what it frees, where NumPy and the worker's next task cannot use it.
        pa.default_memory_pool().release_unused()


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Index ranges that each cost less than ``budget`` without their last element."""
    turns = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    return pairwise([*np.flatnonzero(changes(turns)).tolist(), len(costs)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """True at the first element, and wherever a column differs from the element before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for integers this is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[changes(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """``start, start + 1, ...`` for each of ``lengths``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and their offsets. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values after which every bit depends on all others."""
    hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> 29)


class SpanHasher:
    """Polynomial hashes of any stretches of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        terms = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
        terms[1:] *= values + np.uint64(1)
        self._sums = np.cumsum(terms, out=terms)
        self._scales = np.cumprod(np.full(len(values) + 1, _GOLDEN_RATIO_MOD_INVERSE))

    def spans(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """The hash of each ``values[start:stop]``."""
        return (self._sums[stops] - self._sums[starts]) * self._scales[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` values."""
        return self.spans(slice(None, -width), slice(width, None))
