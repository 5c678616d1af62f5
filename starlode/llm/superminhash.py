"""Vectorized SuperMinHash signatures (Ertl, 2017) for a batch of sets.

Each element generates a permutation of the signature's slots, and its candidate value for the j-th
slot is j plus a random fraction. An element's values are thus stratified rather than independent,
which lowers the variance of the similarity estimate. A set terminates early once all its slots are
below the next j, so a large set processes each element only once.
"""

import numpy as np

from starlode.llm.arrays import hash_to_range, mix64

_FRACTION_BITS = 32
_ELEMENTS_PER_BATCH = 1 << 18


def signatures(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, n_slots: int
) -> np.ndarray:
    """Return one row of ``n_slots`` minima per set, given 64-bit ``elements`` and their ``set_ids``.

    Duplicate elements have no effect. An empty set has the maximum int64 value in every slot.
    """
    minima = np.full((n_sets, n_slots), np.iinfo(np.int64).max)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_minima(minima, elements[batch], set_ids[batch])
    return minima


def band_buckets(signature_rows: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket hash per band of each signature. Bands do not share buckets."""
    n_sets, n_slots = signature_rows.shape
    slot_hashes = mix64(signature_rows.view(np.uint64) ^ mix64(np.arange(n_slots)))
    return (
        slot_hashes.reshape(n_sets, n_bands, n_slots // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _update_minima(
    minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``minima`` in place, vectorizing each Fisher-Yates step over unfinished sets' elements."""
    n_slots = minima.shape[1]
    identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots))
    permutations = np.tile(identity, len(elements))
    row_offsets = np.arange(len(elements)) * n_slots
    for j in range(n_slots):
        hashes = mix64(elements, j)
        swap_indices = row_offsets + j + hash_to_range(hashes, n_slots - j)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + j]
        candidate_values = hashes.astype(np.uint32).astype(np.int64) + (
            j << _FRACTION_BITS
        )
        np.minimum.at(minima.reshape(-1), set_ids * n_slots + slots, candidate_values)
        is_active = (minima.max(axis=1) >> _FRACTION_BITS > j)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        row_offsets = row_offsets[is_active]
        if not len(row_offsets):
            return
