"""k-nearest-neighbour document quality classifier in a latent semantic (LSA) space.

The space is fitted by a truncated SVD of the TF-IDF matrix of a bounded sample of labelled
documents. The projection and the sample's vectors are broadcast. Every document is then compared
with every labelled vector in batches, so scoring needs no shuffle.

Low-quality text differs from prose more in form than in topic, so each word contributes three
terms: the word itself, its shape, and the distance to the previous occurrence of the phrase it
starts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from starlode.llm.arrays import (
    hash_to_range,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from starlode.llm.corpus import LabeledSample
from starlode.llm.tasks import split_into_chunks, make_text_udf
from starlode.llm.words import Words, window_hashes

# Byte classes: lowercase or non-ASCII, uppercase, digits, punctuation. All other bytes are symbols.
_BYTE_CLASSES = [
    bytes([*range(97, 123), *range(128, 256)]),
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:",
]
_BYTE_TO_CLASS = np.array(
    [
        [*(byte in members for members in _BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ]
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1

_WORD_LENGTH_BINS = [2, 5, 13, 25]
_PHRASE_WORDS = 3
_PHRASE_GAP_BINS = [1, 2, 8, 64]
_TERM_GROUP_SIZES = [
    512,
    _N_BYTE_CLASSES**3 * (len(_WORD_LENGTH_BINS) + 1),
    len(_PHRASE_GAP_BINS) + 1,
]

_PRODUCTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: ``projection`` maps terms to the latent space of the unit-norm ``examples``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbors: int

    @classmethod
    def fit(
        cls, sample: LabeledSample, n_topics: int = 32, n_neighbors: int = 7
    ) -> "QualityClassifier":
        """Fit the classifier on a sample in which label 1 marks high-quality documents."""
        n_features = sum(_TERM_GROUP_SIZES)
        tf_blocks = [
            term_frequencies(sample.texts[chunk])
            for chunk in split_into_chunks(sample.texts)
        ]
        tf_blocks = tf_blocks or [np.zeros((0, n_features), np.float32)]
        doc_freq = sum(np.count_nonzero(tf, axis=0) for tf in tf_blocks)
        idf = 1 + np.log((1 + len(sample.labels)) / (1 + doc_freq))
        tfidf_blocks = (_l2_normalize_rows(tf * idf) for tf in tf_blocks)
        _, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tfidf_blocks))
        projection = idf[:, None] * eigenvectors[:, -n_topics:]
        examples = _l2_normalize_rows(np.vstack([tf @ projection for tf in tf_blocks]))
        return cls(projection, examples, sample.labels, n_neighbors)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the fraction of high-quality neighbours of a text, weighted by cosine similarity.

        All examples tied for the k-th rank vote. A text with no similar example, such as an empty
        or null one, gets the mean label, or 0.5 if there are no examples. Identical texts get
        identical scores. Texts are never truncated, so memory use grows with text length.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value.vote(texts), "double"
        )(text)

    def vote(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` locally for an Arrow array of texts."""
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        scores = np.full(len(texts), self.labels.mean())
        k = min(self.n_neighbors, len(self.labels))
        batch_size = self._block_rows()
        for start in range(0, len(texts), batch_size):
            vectors = _l2_normalize_rows(
                term_frequencies(texts[start : start + batch_size]) @ self.projection
            )
            # Round to float32 so that identical examples tie regardless of summation order.
            similarities = (vectors @ self.examples.T).astype(np.float32)
            threshold = np.maximum(
                np.partition(similarities, -k, axis=1)[:, [-k]], 1e-6
            )
            rows, neighbors = np.nonzero(similarities >= threshold)
            weights = similarities[rows, neighbors]
            total_weight = np.bincount(rows, weights, len(vectors))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbors], len(vectors)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + batch_size],
                where=total_weight > 0,
            )
        return pa.array(scores)

    def _block_rows(self) -> int:
        return max(
            1, _PRODUCTS_PER_BATCH // max(len(self.labels), sum(_TERM_GROUP_SIZES))
        )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_indices = lengths_to_parent_indices(words.counts)
    word_lengths = words.ends - words.starts
    shape_ids = np.searchsorted(_WORD_LENGTH_BINS, word_lengths, "right")
    for byte_offsets in (
        words.starts,
        words.starts + (word_lengths > 1),
        words.ends - 1,
    ):
        shape_ids = (
            shape_ids * _N_BYTE_CLASSES + _BYTE_TO_CLASS[words.data[byte_offsets]]
        )
    gap_bins = np.searchsorted(
        _PHRASE_GAP_BINS, _phrase_gaps(hashes, text_indices, words.counts), "right"
    )

    counts = [
        np.bincount(
            text_indices * size + term_ids, minlength=len(texts) * size
        ).reshape(-1, size)
        for term_ids, size in zip(
            [hash_to_range(hashes, _TERM_GROUP_SIZES[0]), shape_ids, gap_bins],
            _TERM_GROUP_SIZES,
        )
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _phrase_gaps(
    hashes: np.ndarray, text_indices: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the distance in words to each phrase's previous occurrence in its text, or 0 if none."""
    starts = np.flatnonzero(
        concat_ranges(_PHRASE_WORDS - word_counts, word_counts) <= 0
    )
    phrase_hashes = window_hashes(hashes, _PHRASE_WORDS)[starts]
    # Pack each phrase's position into the low bits of its hash so a single sort orders by both.
    position_bits = np.uint64(len(hashes).bit_length())
    sorted_keys = np.sort(phrase_hashes << position_bits | starts.view(np.uint64))
    positions = (sorted_keys & ((np.uint64(1) << position_bits) - np.uint64(1))).view(
        np.int64
    )
    repeat_indices = np.flatnonzero(
        ~run_start_mask(sorted_keys >> position_bits, text_indices[positions])
    )
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions[repeat_indices]] = (
        positions[repeat_indices] - positions[repeat_indices - 1]
    )
    return gaps


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
