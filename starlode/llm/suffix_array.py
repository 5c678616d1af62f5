"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix are adjacent in sorted order. These longest common prefix (LCP)
intervals nest into a tree that a single stack-based scan enumerates. An interval's prefix is always
right-maximal. It is a maximal repeat if it is also left-maximal, that is, if the bytes preceding
its suffixes differ. Input strings are fragments of bounded length, so suffixes are sorted as
fixed-width keys.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starlode.llm.arrays import (
    GOLDEN_GAMMA,
    split_by_weight,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from starlode.llm.words import sliding_uint64

# Sentinel left context for a suffix at the start of its string, or an interval with mixed contexts.
_DIVERSE = -1
_SUFFIXES_PER_BATCH = 1 << 16
_POSITIONS_PER_BATCH = 1 << 18


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of repeats as lengths, occurrence counts and flattened positions in ``data``.

    ``offsets`` delimits the strings in ``data``. Strings flagged in ``has_duplicates`` count twice.
    """
    n_suffixes = np.maximum(np.diff(offsets) - min_length + 1, 0)
    starts = concat_ranges(offsets[:-1], n_suffixes)
    string_ids = lengths_to_parent_indices(n_suffixes)
    if not len(starts):
        return
    left_contexts = np.where(
        starts == offsets[string_ids], _DIVERSE, data[starts - 1].astype(np.int16)
    )
    weights = 1 + has_duplicates[string_ids]
    width = int(np.diff(offsets).max())
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )

    for candidates in _batch_candidate_suffixes(
        span_hashes(data, min_length)[starts], left_contexts, weights
    ):
        candidates = np.repeat(candidates, weights[candidates])
        lengths = offsets[string_ids[candidates] + 1] - starts[candidates]
        order, lcp = _sort_suffixes(windows[starts[candidates]], lengths)
        suffixes = candidates[order]
        lcp[lcp < min_length] = 0
        intervals = list(
            left_diverse_intervals(lcp.tolist(), left_contexts[suffixes].tolist())
        )
        repeat_lengths, first_indices, last_indices = (
            np.array(intervals, np.int64).reshape(-1, 3).T
        )
        sizes = last_indices - first_indices + 1
        for batch in split_by_weight(sizes, _POSITIONS_PER_BATCH):
            positions = starts[suffixes][
                concat_ranges(first_indices[batch], sizes[batch])
            ]
            repeat_ids = lengths_to_parent_indices(sizes[batch])
            is_distinct = run_start_mask(repeat_ids, positions)
            yield repeat_lengths[batch], np.bincount(
                repeat_ids[is_distinct]
            ), positions[is_distinct]


def left_diverse_intervals(
    lcp: list[int], left_contexts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``length, first, last`` for each left-diverse LCP interval.

    ``lcp[i]`` is the LCP length of suffixes i and i + 1; ``left_contexts[i]`` is the byte before suffix i.
    """
    stack = [[0, 0, _DIVERSE]]
    for last, (length, context) in enumerate(zip(lcp, left_contexts)):
        first = last
        while length <= (top := stack[-1])[0]:
            if top[2] != context:
                top[2] = _DIVERSE
            if length == top[0]:
                break
            closed_length, first, context = stack.pop()
            if context == _DIVERSE:
                yield closed_length, first, last
        else:
            stack.append([length, first, context])


def span_hashes(data: np.ndarray, span: int) -> np.ndarray:
    """Hash every sliding window of ``span`` bytes. ``span`` must be at least eight."""
    hashes = sliding_uint64(data) * GOLDEN_GAMMA
    n_hashed_bytes = 8
    while n_hashed_bytes < span:
        step = min(n_hashed_bytes, span - n_hashed_bytes)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        n_hashed_bytes += step
    return hashes[: max(len(data) - span + 1, 0)]


def _batch_candidate_suffixes(
    keys: np.ndarray, left_contexts: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidate suffix indices, keeping equal ``keys`` in the same batch.

    Buckets with a single suffix or a single left context are skipped, because they cannot contain
    a maximal repeat of any length.
    """
    order = np.argsort(keys)
    bucket_starts = np.flatnonzero(run_start_mask(keys[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    min_context, max_context = (
        ufunc.reduceat(left_contexts[order], bucket_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_diverse = (min_context == _DIVERSE) | (min_context < max_context)
    is_candidate = is_diverse & (np.add.reduceat(weights[order], bucket_starts) > 1)
    bucket_starts, sizes = bucket_starts[is_candidate], sizes[is_candidate]
    for batch in split_by_weight(sizes, _SUFFIXES_PER_BATCH):
        yield order[concat_ranges(bucket_starts[batch], sizes[batch])]


def _sort_suffixes(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of suffixes given as rows of bytes."""
    rows *= np.arange(rows.shape[1]) < lengths[:, None]
    # Append the length as a tiebreaker, so a suffix sorts before itself extended with zero bytes.
    keys = np.hstack([rows, lengths.astype(">u4").view(np.uint8).reshape(-1, 4)])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    padded_lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
    )
    return order, np.append(
        np.minimum(padded_lcp, np.minimum(lengths[1:], lengths[:-1])), 0
    )
