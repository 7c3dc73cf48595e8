"""NumPy utilities for ragged arrays: many short sequences concatenated into one flat array.

``offsets`` always starts with 0 and has one more entry than there are sequences.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The odd integer nearest to 2**64 divided by the golden ratio, and the SplitMix64 multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with one more symbol. The empty sequence hashes to 0."""
    return mix64(symbols.astype(np.uint64) + hashes + GOLDEN_RATIO_64)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes = extend_hash(hashes, column)
    return hashes


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices that cost at most ``max_cost`` or hold a single oversized item."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each sequence."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow string or binary array that has no nulls."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group is split, yielding (batch, group offsets)."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
        pending = batch[offsets[-2] :]
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


class RangeHashes:
    """Computes the polynomial hash of any range of an array in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.powers, self._inverses = _power_tables(max(20, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, self.powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def polynomials(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each range's sum of ``symbol * powers[index within the range]``.

        These sums can be combined to hash a concatenation of ranges.
        """
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return extend_hash(
            self.polynomials(starts, ends) * GOLDEN_RATIO_64, ends - starts
        )


@lru_cache(maxsize=1)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    tables = np.empty((2, 1 << bits), np.uint64)
    tables[0], tables[1], tables[:, 0] = (
        GOLDEN_RATIO_64,
        pow(int(GOLDEN_RATIO_64), -1, 1 << 64),
        1,
    )
    return tuple(np.cumprod(tables, axis=1, out=tables))
