"""Bit-sliced Bloom signatures of a few thousand documents (Goodwin et al., "BitFunnel", 2017).

A document's signature is a Bloom filter of its terms. The filters are stored transposed: a *slice*
holds one bit position across all documents, so the AND of a term's few slices is a mask of the
documents that may contain it. False positives are possible, but false negatives are not.

A term is inserted once for each of the :data:`TIERS` that its frequency reaches, so signatures also
give an upper bound on term frequency. Each filter's width is a power of two sized to its document,
and filters of the same width share a slice matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starlode.llm.arrays import mix64

# Minimum term frequency of each tier.
TIERS = (1, 2, 3, 6, 16)

# These settings keep the false positive rate below 0.1%.
_N_PROBES = 6
_BITS_PER_ENTRY = 16
_MIN_WIDTH = 512


def compute_probe_hashes(terms: np.ndarray) -> np.ndarray:
    """Return the hashes that select each term's slices, indexed by (probe, term, tier)."""
    return np.stack([_probes(terms, tier) for tier in range(len(TIERS))], axis=2)


def _probes(terms: np.ndarray, tier: int) -> np.ndarray:
    salts = range(tier * _N_PROBES, (tier + 1) * _N_PROBES, 2)
    return np.vstack(
        [mix64(terms, salt).view("<u4").reshape(-1, 2).T for salt in salts]
    )


@dataclass(frozen=True)
class Signatures:
    """One bit-packed slice matrix per filter width, and the number of documents in each."""

    matrices: Sequence[np.ndarray]
    sizes: Sequence[int]

    @classmethod
    def of(
        cls, docs: np.ndarray, terms: np.ndarray, frequencies: np.ndarray
    ) -> tuple["Signatures", np.ndarray]:
        """Build signatures from distinct (document index, term hash) pairs.

        Also returns the document index of each matrix column.
        """
        n_entries = np.bincount(docs, np.searchsorted(TIERS, frequencies, "right"))
        required_bits = np.maximum(n_entries * _BITS_PER_ENTRY, _MIN_WIDTH)
        widths = 1 << np.ceil(np.log2(required_bits)).astype(np.int64)
        doc_order = np.argsort(widths, kind="stable")
        doc_order = doc_order[n_entries[doc_order] > 0]
        filter_offsets = np.zeros_like(widths)
        filter_offsets[doc_order] = np.cumsum(widths[doc_order]) - widths[doc_order]

        bits = np.zeros(widths[doc_order].sum(), bool)
        for tier, min_frequency in enumerate(TIERS):
            reaches_tier = frequencies >= min_frequency
            docs = docs[reaches_tier]
            terms = terms[reaches_tier]
            frequencies = frequencies[reaches_tier]
            starts = filter_offsets[docs]
            masks = widths[docs] - 1
            for hashes in _probes(terms, tier):
                bits[starts + (hashes & masks)] = True

        unique_widths, sizes = np.unique(widths[doc_order], return_counts=True)
        filter_groups = np.split(bits, np.cumsum(unique_widths * sizes))
        matrices = [
            np.packbits(group.reshape(n, -1).T, axis=1)
            for group, n in zip(filter_groups, sizes)
        ]
        return cls(matrices, sizes.tolist()), doc_order

    @classmethod
    def from_bytes(cls, buffers: Sequence[bytes], sizes: Sequence[int]) -> "Signatures":
        """Deserialize the output of :meth:`to_bytes`."""
        flat_arrays = (np.frombuffer(buffer, np.uint8) for buffer in buffers)
        return cls(
            [array.reshape(-1, (n + 7) // 8) for array, n in zip(flat_arrays, sizes)],
            sizes,
        )

    def to_bytes(self) -> list[bytes]:
        """Serialize each matrix in row-major order, with one row per slice."""
        return [matrix.tobytes() for matrix in self.matrices]

    def weighted_sums(
        self, probe_hashes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the probed terms that may reach each tier, indexed by (tier, document)."""
        packed_matches = [
            np.bitwise_and.reduce(matrix.take(probe_hashes & (len(matrix) - 1), axis=0))
            for matrix in self.matrices
        ]
        tier_matches = np.bitwise_and.accumulate(
            np.concatenate(packed_matches, axis=2), axis=1
        )
        sums = np.einsum("t,tkd->kd", weights, np.unpackbits(tier_matches, axis=2))
        starts = 8 * np.cumsum([0, *(matrix.shape[1] for matrix in self.matrices)])
        return np.hstack(
            [sums[:, start : start + n] for start, n in zip(starts, self.sizes)]
        )
