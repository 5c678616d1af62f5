"""Partitioning and serialization of sharded n-gram counts.

N-grams are arrays with one row per word, last word first, padded with ``NOTHING``; values follow as
additional rows. As in Brants et al. (2007), n-grams are partitioned by their last two words, so a
single request finds an n-gram and all of its backoff n-grams.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starlode.llm.arrays import HashIndex, hash_to_range, find, mix64, run_start_mask
from starlode.llm.lexicon import NOTHING
from starlode.llm.packets import pack, unpack


@dataclass(frozen=True)
class NgramPartitioner:
    """Assigns n-grams to shards, splitting *hot* bigrams across shards by the third word.

    A bigram is hot if it is too frequent for one shard. ``hot_keys`` holds the sorted
    :func:`hash_ngrams` values of those bigrams. Every shard reads their counts from ``hot_counts``;
    their weights are stored in the shard of the bigram itself.
    """

    n_shards: int
    hot_keys: np.ndarray
    hot_counts: np.ndarray

    def hot_places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of the hot bigram that each n-gram ends in, or -1 if there is none."""
        return find(self.hot_keys, hash_ngrams(ngrams[:2]))

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. Unigrams go round-robin by id, so lookups need no search."""
        keys = hash_ngrams(ngrams[:2])
        hot_indices = np.flatnonzero(find(self.hot_keys, keys) >= 0)
        keys[hot_indices] = hash_ngrams(ngrams[:3].take(hot_indices, axis=1))
        shards = hash_to_range(keys, self.n_shards)
        unigram_indices = np.flatnonzero(ngrams[1] == NOTHING)
        shards[unigram_indices] = ngrams[0][unigram_indices] % self.n_shards
        return shards


@dataclass(frozen=True)
class Level:
    """A shard's n-grams of one order, without padding, and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    def places_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram's suffix in this level, or -1 if it is absent."""
        return self._index.find(hash_ngrams(ngrams[: len(self.grams)]))

    def where(self, mask: np.ndarray) -> "Level":
        if mask.all():
            return self
        return Level(self.grams.compress(mask, axis=1), self.counts[mask])

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(hash_ngrams(self.grams))


def build_ngram_levels(
    rows: np.ndarray, partitioner: NgramPartitioner, min_count: int = 1
) -> list[Level]:
    """Build the levels of order 2 and up from a shard's :func:`merged` rows.

    Each lower-order n-gram is aggregated from a contiguous run of those rows.
    """
    ngrams, counts, levels = rows[:-1], rows[-1], []
    for order in range(len(ngrams), 1, -1):
        if order < len(ngrams):
            run_starts = np.flatnonzero(run_start_mask(*ngrams[:order]))
            ngrams = ngrams[:order].take(run_starts, axis=1)
            counts = np.add.reduceat(counts, run_starts)
        if order == 2 and len(partitioner.hot_keys):
            hot_indices = partitioner.hot_places(ngrams)
            counts = np.where(
                hot_indices < 0, counts, partitioner.hot_counts[hot_indices]
            )
        levels.insert(
            0,
            Level(ngrams, counts).where(
                (ngrams[-1] != NOTHING) & (counts >= min_count)
            ),
        )
    return levels


def merged(rows: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate n-grams and sort the result by word ids."""
    keys = rows[0]
    for word_ids in rows[1:-1]:
        radix = int(word_ids.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + word_ids
    sort_order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    result = rows.take(sort_order[run_starts], axis=1)
    result[-1] = np.add.reduceat(rows[-1][sort_order], run_starts)
    return result


def serialize_ngrams(rows: np.ndarray) -> pa.Array:
    """Serialize :func:`merged` rows to about five bytes per n-gram after Parquet compression."""
    return pack([np.concatenate([np.diff(rows[0], prepend=0), *rows[1:]])])


def deserialize_ngrams(payload: pa.Array, order: int) -> np.ndarray:
    """Deserialize a payload written by :func:`serialize_ngrams`."""
    rows = unpack(payload, 1).reshape(order + 1, -1)
    np.cumsum(rows[0], out=rows[0])
    return rows


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. Padding does not affect the hash."""
    multipliers = mix64(np.arange(len(ngrams))) | np.uint64(1)
    return np.einsum("w,wg->g", multipliers, ngrams.view(np.uint64))


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of each input n-gram among them.

    Input positions are packed into the low bits of the sort keys. If two keys collide in all other
    bits, an n-gram may be listed more than once, which costs an extra row but changes no sum.
    """
    keys = hash_ngrams(ngrams)
    index_mask = np.uint64((1 << ngrams.shape[1].bit_length()) - 1)
    packed_keys = keys & ~index_mask
    packed_keys |= np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    sort_order = (packed_keys & index_mask).view(np.int64)
    is_run_start = run_start_mask(keys[sort_order])
    inverse = np.empty_like(sort_order)
    inverse[sort_order] = np.cumsum(is_run_start) - 1
    return ngrams.take(sort_order[np.flatnonzero(is_run_start)], axis=1), inverse


def totals(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each group id."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def summed(ngrams: np.ndarray, values: Iterable[np.ndarray], order: int) -> np.ndarray:
    """Return the distinct n-grams, padded to ``order``, with the sums of their values."""
    unique_ngrams, inverse = distinct(ngrams)
    return np.vstack(
        [
            pad_ngrams(unique_ngrams, order),
            *(totals(inverse, x, unique_ngrams.shape[1]) for x in values),
        ]
    )


def pad_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pad n-grams to ``order`` words with ``NOTHING``."""
    return np.pad(ngrams, [(0, order - len(ngrams)), (0, 0)], constant_values=NOTHING)
