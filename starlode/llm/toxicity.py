"""A fastText-style subword toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, and classified by a
linear softmax layer. A misspelled insult not seen in training still shares most of its n-grams with
the known spelling. The embeddings and the softmax layer are trained jointly on a bounded sample and
then broadcast, so scoring requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from starlode.llm.arrays import (
    hash_to_range,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from starlode.llm.corpus import LabeledSample
from starlode.llm.tasks import split_into_chunks, make_text_udf
from starlode.llm.words import to_byte_buffers, window_hashes

N_BUCKETS = 1 << 20
NGRAM_LENGTHS = (3, 4, 5)

_CHUNK_BYTES = 4 << 20

# Additive smoothing: each n-gram's pseudocount in the toxic class, scaled pro rata for the other.
_PRIOR_OCCURRENCES = 10


@dataclass(frozen=True)
class TrainingSettings:
    """The embedding dimension and the hyperparameters for full-batch Adam."""

    dimensions: int = 4
    steps: int = 30
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding per n-gram hash bucket, plus the weights and biases of a two-class softmax."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, sample: LabeledSample, settings: TrainingSettings = TrainingSettings()
    ) -> "ToxicityModel":
        """Train by minimizing cross-entropy on a sample in which label 1 marks toxic documents.

        If either class is missing, the model predicts the smoothed class prior (0.5 for an empty sample).
        """
        targets = np.eye(2)[sample.labels]
        weights = 10 * np.random.default_rng(settings.seed).normal(
            size=(settings.dimensions, 2)
        )
        embeddings = np.zeros((N_BUCKETS, settings.dimensions), np.float32)
        model = cls(embeddings, weights, np.log(targets.sum(axis=0) + 1))
        if not targets.any(axis=0).all():
            return model

        chunks = split_into_chunks(sample.texts, 2 * _CHUNK_BYTES)
        bags, seen = [Bags.of(sample.texts[chunk]) for chunk in chunks], np.zeros(
            N_BUCKETS, bool
        )
        for bag in bags:
            seen[bag.buckets] = True
        compact_ids = np.cumsum(seen, dtype=np.int32) - 1
        bags = [replace(bag, buckets=compact_ids[bag.buckets]) for bag in bags]
        examples = [(bag, targets[chunk]) for bag, chunk in zip(bags, chunks)]

        compact_model = replace(
            model, embeddings=np.zeros((seen.sum(), settings.dimensions))
        )
        parameters = [
            compact_model.embeddings,
            compact_model.weights,
            compact_model.biases,
        ]
        lr_scales = [_ngram_learning_rates(examples, seen.sum())[:, None], 1.0, 0.2]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, settings.steps + 1):
            states = zip(
                parameters,
                lr_scales,
                first_moments,
                second_moments,
                compact_model.gradients(examples),
            )
            for param, lr_scale, first_moment, second_moment, grad in states:
                first_moment += 0.2 * (grad - first_moment)
                second_moment += 0.1 * (grad**2 - second_moment)
                direction = (
                    first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
                )
                param -= settings.learning_rate * lr_scale * direction
        embeddings[seen] = compact_model.embeddings
        return model

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column with the probability that each text is toxic.

        A text with no words is scored from the biases only. Identical texts get identical scores.
        Texts are never split, so memory use is proportional to text size.
        """
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return make_text_udf(spark, predict_toxicity, "double", _CHUNK_BYTES)(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute :meth:`score` locally for an in-memory array of texts."""
        return self._softmax(Bags.of(texts))

    def gradients(self, examples: list[tuple["Bags", np.ndarray]]) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy for the embeddings, weights and biases."""
        bucket_grads = np.zeros(len(self.embeddings))
        bias_grad = 0.0
        for bag, targets in examples:
            errors = self._softmax(bag) - targets[:, 1]
            bucket_grads += bag.attribute(errors, len(bucket_grads))
            bias_grad += errors.sum()
        class_signs = np.array([-1.0, 1.0])
        logit_grads = np.outer(bucket_grads, class_signs)
        return [
            logit_grads @ self.weights.T,
            self.embeddings.T @ logit_grads,
            bias_grad * class_signs,
        ]

    def _softmax(self, bags: "Bags") -> np.ndarray:
        """Return the toxic-class probability of each text.

        Both layers are linear, so embeddings are projected to scalars before averaging.
        """
        projected = self.embeddings @ np.diff(self.weights).ravel().astype(
            self.embeddings.dtype
        )
        return 0.5 + 0.5 * np.tanh((bags.average(projected) + np.diff(self.biases)) / 2)


def _ngram_learning_rates(
    examples: list[tuple["Bags", np.ndarray]], n_buckets: int
) -> np.ndarray:
    """Return a learning rate scale from 0 to 1 per n-gram, based on its class log-count ratio.

    A few insults among hundreds of words determine the label. With a uniform learning rate, the
    many neutral n-grams would overfit the sample before the discriminative ones were learned.
    """
    counts = np.zeros((2, n_buckets))
    for bag, targets in examples:
        unweighted_bag = replace(bag, shares=np.ones_like(bag.shares))
        counts += [
            unweighted_bag.attribute(class_targets, n_buckets)
            for class_targets in targets.T
        ]
    totals = counts.sum(axis=1, keepdims=True) + 1
    non_toxic_counts, toxic_counts = counts * totals[1] / totals + _PRIOR_OCCURRENCES
    abs_log_ratio = np.abs(np.log(toxic_counts / non_toxic_counts))
    return (abs_log_ratio / abs_log_ratio.max(initial=1e-9)) ** 4


@dataclass(frozen=True)
class Bags:
    """Sparse representation of texts as bags of words, and distinct words as bags of hashed n-grams.

    Each text has ``n_words`` consecutive entries in ``words`` and ``shares``; the shares are weights
    that turn sums over the text's n-grams into means. Each distinct word has ``n_grams`` consecutive
    entries in ``buckets``.
    """

    n_words: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    n_grams: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        encoded = word_lists.flatten().dictionary_encode()
        ngram_counts, buckets = _hash_subwords(encoded.dictionary)
        pairs = (
            lengths_to_parent_indices(word_lists.value_lengths().to_numpy()) << 32
            | encoded.indices.to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        text_ids = pairs >> 32
        word_ids = pairs.astype(np.int32)
        ngrams_per_text = np.maximum(
            np.bincount(text_ids, counts * ngram_counts[word_ids], len(texts)), 1
        )
        word_weights = (counts / ngrams_per_text[text_ids]).astype(np.float32)
        return cls(
            np.bincount(text_ids, minlength=len(texts)),
            word_ids,
            word_weights,
            ngram_counts,
            buckets,
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's n-grams."""
        word_sums = segment_sums(bucket_values.take(self.buckets), self.n_grams)
        return segment_sums(word_sums.take(self.words) * self.shares, self.n_words)

    def attribute(self, text_values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Scatter-add one value per text to its buckets; the transpose of :meth:`average`."""
        weights = np.repeat(text_values, self.n_words) * self.shares
        word_sums = np.bincount(self.words, weights, len(self.n_grams))
        return np.bincount(self.buckets, np.repeat(word_sums, self.n_grams), n_buckets)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count of each space-padded word, and all their hash buckets concatenated."""
    ngram_counts = [np.zeros(0, np.int64)]
    buckets = [np.zeros(0, np.int32)]
    for chunk in split_into_chunks(words):
        padded = pc.binary_join_element_wise(
            " ", words[chunk].cast(pa.string()), " ", ""
        )
        lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            to_byte_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = np.append(code_points, [0] * max(NGRAM_LENGTHS)).astype(np.uint64)
        remaining_chars = -concat_ranges(-lengths, lengths)
        hashes = np.column_stack(
            [
                window_hashes(code_points, n)[: len(remaining_chars)]
                for n in NGRAM_LENGTHS
            ]
        )
        fits_in_word = remaining_chars[:, None] >= NGRAM_LENGTHS
        ngram_counts.append(segment_sums(fits_in_word.sum(axis=1), lengths))
        buckets.append(hash_to_range(hashes[fits_in_word], N_BUCKETS).astype(np.int32))
    return np.concatenate(ngram_counts), np.concatenate(buckets)
