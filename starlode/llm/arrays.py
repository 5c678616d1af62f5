"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash 64-bit values with SplitMix64; each ``salt`` selects a different bijection."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((salt + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``0 .. limit - 1``. ``limit`` must be at most 2^32."""
    return ((hashes >> np.uint64(32)) * np.uint64(limit) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=0
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


class HashIndex:
    """Maps distinct 64-bit hashes to their indices. Collisions go to a smaller overflow index."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._slots = np.full(4 * len(hashes), -1, np.int32)
        slots = hash_to_range(hashes, len(self._slots))
        indices = np.arange(len(hashes), dtype=np.int32)
        self._slots[slots] = indices
        self._losers = np.append(np.flatnonzero(self._slots[slots] != indices), -1)
        self._rest = (
            HashIndex(mix64(hashes[self._losers[:-1]])) if len(hashes) else None
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if it is missing."""
        if self._rest is None:
            return np.full(len(keys), -1)
        indices = self._slots[hash_to_range(keys, len(self._slots))].astype(np.int64)
        collisions = np.flatnonzero((self._hashes[indices] != keys) & (indices >= 0))
        indices[collisions] = self._losers[self._rest.find(mix64(keys[collisions]))]
        return indices


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split rows into slices that exceed ``target_weight`` by less than their last row's weight."""
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(weights)[:-1] // target_weight)
        ).tolist(),
        len(weights),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
