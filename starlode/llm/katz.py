"""Compute document log probabilities under an n-gram model with Katz backoff (Katz, 1987).

    P(w | h) = discounted(count(h w)) / count(h)    if h w is in the model
             = weight(h) * P(w | h without its oldest word)    otherwise

Counts use Good-Turing discounting, and the backoff weight ``weight(h)`` redistributes exactly the
discounted mass to the remaining words. The mass discounted from unigrams is the probability of an
out-of-vocabulary word.

The model is stored as two sharded tables (:mod:`starlode.llm.ngrams`), one of counts and one of
backoff weights. Both are written once, bucketed by shard, and never broadcast or shuffled. Only
packets of encoded integers are shuffled, and each block of texts deduplicates its n-grams before
sending them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from starlode.llm import ngrams
from starlode.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from starlode.llm.lexicon import (
    FIRST_WORD,
    NOTHING,
    START,
    TokenBlocks,
    Lexicon,
    UnigramCounts,
)
from starlode.llm.ngrams import Level, NgramPartitioner
from starlode.llm.packets import group_by_destination, pack, unpack
from starlode.llm.tasks import map_in_chunks, split_into_chunks
from starlode.llm.words import to_byte_buffers
from starlode.operators.sizing import estimate_bucket_count
from starlode.operators.skew import MAX_BROADCAST_KEYS
from starlode.scratch import materialize, materialize_bucketed

# Discounted counts are fixed-point integers, so their sums do not depend on summation order.
FIXED_POINT_SCALE = 1 << 16

# Every count is discounted by at least this much, so no word has zero probability in any context.
MIN_DISCOUNT = FIXED_POINT_SCALE // 128

_PACKETS_SCHEMA = "shard long, sender long, n_rows long, payload binary"
_COUNTS_SCHEMA = "shard long, counts binary, spectra array<long>"
_WEIGHTS_SCHEMA = "shard long, weights binary"
_SCORES_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, "
    "score double"
)
_FLOAT32_ONE_BITS = np.float32(1).view(np.uint32)

# Maximum number of scoring passes. Each pass frees its shuffle files before the next one starts.
_TURNS = 3


@dataclass(frozen=True)
class KatzSettings:
    """Settings for a Katz backoff model.

    Counts up to ``max_discounted`` are discounted. All n-grams are kept unless ``min_count`` is
    raised, in which case rarer n-grams of two or more words are pruned and their mass goes to
    backoff. ``smoothing`` is the additive smoothing constant for the unigram score.
    ``shard_tokens`` controls shard size and does not affect results.
    """

    order: int = 3
    max_discounted: int = 5
    min_count: int = 1
    smoothing: float = 0.1
    shard_tokens: int = 600_000


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    ``counts`` and ``weights`` have one row per shard. ``corpus`` is the encoded input to :meth:`fit`.
    """

    lexicon: Lexicon
    estimator: "Estimator"
    counts: DataFrame
    weights: DataFrame
    corpus: TokenBlocks

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_training: Column | None = None,
        settings: KatzSettings = KatzSettings(),
    ) -> "KatzModel":
        """Fit a model on the rows where ``is_training`` is true. Rows are not deduplicated."""
        if settings.order < 2:
            raise ValueError(f"order must be at least 2, got {settings.order}")
        is_training = lit(True) if is_training is None else is_training
        lexicon = Lexicon.learn(docs.where(is_training))
        corpus = lexicon.encode(docs, is_training)
        partitioner = _build_partitioner(
            corpus, lexicon.unigrams, settings.shard_tokens
        )
        estimator = Estimator(settings, lexicon.unigrams, partitioner)
        n_buckets = estimate_bucket_count(docs.sparkSession, partitioner.n_shards)

        partial_counts = map_in_chunks(
            corpus.table, estimator.send_counts, _PACKETS_SCHEMA, "tokens", 1
        )
        by_shard = partial_counts.repartition(n_buckets, "shard").sortWithinPartitions(
            "shard"
        )
        shard_counts = by_shard.mapInArrow(estimator.count, _COUNTS_SCHEMA)
        counts = materialize_bucketed(shard_counts, "shard", n_buckets)
        count_of_counts = np.zeros(
            (settings.order - 1, settings.max_discounted + 2), np.int64
        )
        for flat_idx, n in (
            counts.select(posexplode("spectra")).groupBy("pos").sum("col").collect()
        ):
            count_of_counts.flat[flat_idx] = n
        fitted = estimator.with_discounts(count_of_counts)
        counts = counts.drop("spectra")

        masses = map_in_chunks(counts, fitted.send_masses, _PACKETS_SCHEMA, "counts", 1)
        cogrouped = counts.groupBy("shard").cogroup(masses.groupBy("shard"))
        shard_weights = cogrouped.applyInArrow(
            lambda shard, packets: fitted.weigh(shard, packets), _WEIGHTS_SCHEMA
        )
        weights = materialize_bucketed(shard_weights, "shard", n_buckets)
        return cls(lexicon, fitted, counts, weights, corpus)

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, is_training, n_tokens, n_known, unigram_score, score`` for every row.

        Scores ``docs``, or by default all rows passed to :meth:`fit`. Empty input gives empty
        output. Scores are log10 probabilities of the whole text including its end token, which is
        the only token of an empty or null text. If there were no training rows, every token is
        unknown and both scores are 0. Texts are never split, so memory use grows with text length.
        """
        blocks = self.corpus if docs is None else self.lexicon.encode(docs, lit(False))
        estimator = self.estimator
        n_passes = max(1, min(_TURNS, blocks.n_blocks))
        shards, group_keys = self.weights.join(
            self.counts.hint("merge"), "shard", "left"
        ), ["shard"]
        # Replicate a model that is much smaller than the input, so no shard gets too many requests.
        n_replicas = blocks.n_blocks // (n_passes * estimator.placement.n_shards) + 1
        if n_replicas > 1:
            shards = shards.selectExpr(
                "*", f"explode(sequence(0L, {n_replicas - 1})) AS copy"
            )
            group_keys.append("copy")

        def score_pass(pass_idx: int) -> DataFrame:
            pass_blocks = blocks.table.where(
                f"pmod(xxhash64(block), {n_passes}) = {pass_idx}"
            )
            requests = map_in_chunks(
                pass_blocks, estimator.send_requests, _PACKETS_SCHEMA, "tokens", 1
            )
            requests = requests.selectExpr(
                "*", f"pmod(hash(sender), {n_replicas}L) AS copy"
            )
            by_shard = shards.groupBy(*group_keys).cogroup(
                requests.groupBy(*group_keys)
            )
            responses = by_shard.applyInArrow(
                lambda shard, packets: estimator.answer(shard, packets), _PACKETS_SCHEMA
            )
            by_block = pass_blocks.groupBy("block").cogroup(responses.groupBy("sender"))
            scores = by_block.applyInArrow(
                lambda block, packets: estimator.scores(block, packets), _SCORES_SCHEMA
            )
            return materialize(scores)

        return reduce(DataFrame.unionByName, map(score_pass, range(n_passes)))


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the fixed-point amounts to subtract from the counts 0 to k + 1.

    ``count_of_counts[r]`` is the number of n-grams that occur r times. The last entry of the result
    applies to all counts above k. Discount factors outside (0, 1], which small or very repetitive
    corpora can produce, are ignored.
    """
    k = len(count_of_counts) - 2
    counts = np.arange(1, len(count_of_counts) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (k + 1) * count_of_counts[k + 1] / np.float64(count_of_counts[1])
        turing_ratios = (
            (counts + 1) * count_of_counts[2:] / (counts * count_of_counts[1:-1])
        )
        factors = (turing_ratios - correction) / (1 - correction)
    factors = np.where((factors > 0) & (factors <= 1), factors, 1)
    discounts = np.maximum(
        np.floor((1 - factors) * counts * FIXED_POINT_SCALE), MIN_DISCOUNT
    )
    return np.concatenate([[0], discounts, [MIN_DISCOUNT]]).astype(np.int64)


@dataclass(frozen=True)
class Estimator:
    """The fitting and scoring steps that run on executors.

    ``losses`` has one row of :func:`good_turing_discounts` per n-gram order.
    """

    settings: KatzSettings
    unigrams: UnigramCounts
    placement: NgramPartitioner
    losses: np.ndarray | None = None

    def with_discounts(self, count_of_counts: np.ndarray) -> "Estimator":
        counts, n_words = self.unigrams.spectrum()
        n_bins = self.settings.max_discounted + 2
        unigram_row = np.bincount(np.minimum(counts, n_bins), n_words, n_bins + 1)[
            :n_bins
        ]
        rows = [unigram_row, *count_of_counts]
        return replace(
            self, losses=np.array([good_turing_discounts(row) for row in rows])
        )

    def discounted(self, order: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        return (
            counts * FIXED_POINT_SCALE
            - self.losses[order - 1, np.minimum(counts, self.losses.shape[1] - 1)]
        )

    def send_counts(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit a block's distinct training n-grams with counts, and its hot bigrams without."""
        n = self.settings.order
        grams, inverse = ngrams.distinct(_extract_training_ngrams(block, n))
        hot_bigrams, _ = ngrams.distinct(
            grams[:2].compress(self.placement.hot_places(grams) >= 0, axis=1)
        )
        rows = np.hstack(
            [
                np.vstack([grams, np.bincount(inverse)]),
                ngrams.pad_ngrams(hot_bigrams, n + 1),
            ]
        )
        yield self._send(block["block"][0].as_py(), rows)

    def count(self, packets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate each shard's n-gram counts and compute the count-of-counts for each order."""
        n = self.settings.order
        n_bins = self.settings.max_discounted + 2
        for shard_id, chunks in groupby(
            _pieces(packets), lambda chunk: chunk["shard"][0].as_py()
        ):
            buffered, n_merged = [], self.settings.shard_tokens
            for chunk in chunks:
                buffered.append(unpack(chunk["payload"], n + 1))
                if sum(part.shape[1] for part in buffered) > 2 * n_merged:
                    buffered = [ngrams.merged(np.hstack(buffered))]
                    n_merged = max(n_merged, buffered[0].shape[1])
            rows = ngrams.merged(np.hstack(buffered))
            count_of_counts = []
            for level in ngrams.build_ngram_levels(rows, self.placement):
                counts = np.minimum(
                    level.counts[self._are_events(level, shard_id)], n_bins
                )
                count_of_counts.extend(
                    np.bincount(counts, minlength=n_bins + 1)[:n_bins]
                )
            if self.settings.min_count > 1:
                rows[n - 1][rows[n] < self.settings.min_count] = NOTHING
                rows = ngrams.merged(rows)
            columns = {
                "shard": [shard_id],
                "counts": ngrams.serialize_ngrams(rows),
                "spectra": [count_of_counts],
            }
            yield pa.record_batch(columns)

    def send_masses(self, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit, per context, the summed discounted counts of its words at this and the backoff order."""
        n = self.settings.order
        shard_id = shard["shard"][0].as_py()
        lower_level = None
        rows = []
        for order, level in enumerate(self._levels(shard["counts"]), 2):
            if lower_level is None:
                lower_counts = self.unigrams.count(level.grams[0])
            else:
                lower_counts = lower_level.counts[lower_level.places_of(level.grams)]
            event_idx = np.flatnonzero(self._are_events(level, shard_id))
            masses = self.discounted(order, level.counts), self.discounted(
                order - 1, lower_counts
            )
            contexts = level.grams[1:].take(event_idx, axis=1)
            rows.append(
                ngrams.summed(contexts, (mass[event_idx] for mass in masses), n)
            )
            rows[-1][n:] ^= self._usual_masses(order)
            lower_level = level
        yield self._send(shard_id, np.hstack(rows))

    def weigh(self, shard: pa.Table, packets: pa.Table) -> pa.Table:
        """Compute a shard's float32 backoff weights, for unigrams first and then each higher order."""
        n = self.settings.order
        shard_id = (shard if len(shard) else packets)["shard"][0].as_py()
        masses = unpack(packets["payload"].combine_chunks(), n + 2)
        word_ids = shard_id + self.placement.n_shards * np.arange(
            self._n_words_per_shard
        )
        levels = [Level(word_ids[None], self.unigrams.count(word_ids))]
        levels += self._levels(shard["counts"].combine_chunks())[:-1]
        orders = np.count_nonzero(masses[:n], axis=0)
        weights = []
        for order, level in enumerate(levels, 1):
            level_rows = masses.compress(orders == order, axis=1)
            indices, partial_sums = level.places_of(level_rows), level_rows[
                n:
            ] ^ self._usual_masses(order + 1)
            seen_mass, lower_seen_mass = (
                ngrams.totals(indices, x, len(level.counts)) for x in partial_sums
            )
            if order > 2:
                lower_counts = levels[order - 2].counts[
                    levels[order - 2].places_of(level.grams)
                ]
            else:
                lower_counts = (
                    self.unigrams.count(level.grams[0])
                    if order > 1
                    else self.unigrams.n_tokens
                )
            total, lower_total = (
                FIXED_POINT_SCALE * np.maximum(count, 1)
                for count in (level.counts, lower_counts)
            )
            weights.append(
                (total - seen_mass)
                / total
                / ((lower_total - lower_seen_mass) / lower_total)
            )
        serialized = np.concatenate(weights).astype("<f4").tobytes()
        return pa.table({"shard": [shard_id], "weights": [serialized]})

    def send_requests(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit lookup requests for a block's distinct n-grams, unigrams and hot bigrams."""
        grams, _ = _extract_ngrams(block, self.settings.order)
        yield self._send(block["block"][0].as_py(), self._requests(grams)[0])

    def answer(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        """Look up counts and backoff weights for each requested n-gram.

        Returns the counts of its suffixes of 2 to n words and the weights of those of 2 to n - 1
        words. For a unigram request, the first column holds its weight instead. Weights are XORed
        with the bits of 1.0, so an unseen context is encoded as 0.
        """
        grams = unpack(requests["payload"].combine_chunks(), self.settings.order)
        levels = self._levels(shard["counts"].combine_chunks().drop_null())
        weight_bits = (
            to_byte_buffers(shard["weights"].combine_chunks())[0].view("<u4")
            ^ _FLOAT32_ONE_BITS
        )
        sizes = [self._n_words_per_shard, *(len(level.counts) for level in levels[:-1])]
        unigram_weights, *weights, _ = np.split(weight_bits, np.cumsum(sizes))

        indices = [level.places_of(grams) for level in levels]
        lookups = zip(
            [*(level.counts for level in levels), *weights], indices + indices
        )
        columns = [np.append(values, 0)[idx] for values, idx in lookups]
        if len(unigram_weights):
            unigram_idx = np.flatnonzero(grams[1] == NOTHING)
            columns[0][unigram_idx] = unigram_weights[
                grams[0][unigram_idx] // self.placement.n_shards
            ]
        payload = pack(columns, lengths_to_offsets(requests["n_rows"].to_numpy())[:-1])
        return requests.select(["shard", "sender", "n_rows"]).append_column(
            "payload", payload
        )

    def scores(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block's documents using the responses to its lookup requests."""
        n = self.settings.order
        grams, lengths = _extract_ngrams(block, n)
        requests, gram_idx, *context_indices = self._requests(grams)
        received = unpack(
            responses.sort_by("shard")["payload"].combine_chunks(), 2 * n - 3
        )
        response_idx = np.empty(requests.shape[1], np.int64)
        response_idx[group_by_destination(self.placement.shard_of(requests))[0]] = (
            np.arange(len(response_idx))
        )
        counts = [
            self.unigrams.count(grams[0]),
            *received[: n - 1].take(response_idx[gram_idx], axis=1),
        ]
        weight_lookups = zip(
            [received[0], *received[n - 1 :]], context_indices + [gram_idx] * n
        )
        weights = [
            column[response_idx[request_idx]] for column, request_idx in weight_lookups
        ]

        # An n-gram's context is the (n - 1)-gram that ends at the previous position.
        positions = np.flatnonzero(grams[0] != START)
        word_counts = counts[0][positions]
        probability = self._unigram_probability(word_counts)
        for order in range(2, n + 1):
            count = counts[order - 1][positions]
            context_count = counts[order - 2][positions - 1]
            weight = (
                weights[order - 2][positions - 1].astype(np.uint32) ^ _FLOAT32_ONE_BITS
            ).view(np.float32)
            seen_probability = self.discounted(order, count) / (
                FIXED_POINT_SCALE * np.maximum(context_count, 1)
            )
            probability = np.where(count > 0, seen_probability, weight * probability)

        smoothing = self.settings.smoothing
        smoothed_total = self.unigrams.n_tokens + smoothing * (
            self.unigrams.n_words + 1
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "is_training": block["is_training"][0].values,
                "n_tokens": lengths,
                "n_known": segment_sums(np.sign(word_counts), lengths),
                "unigram_score": segment_sums(
                    np.log10((word_counts + smoothing) / smoothed_total), lengths
                ),
                "score": segment_sums(np.log10(probability), lengths),
            }
        )

    def _unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        distinct_counts, n_words = self.unigrams.spectrum()
        total = max(FIXED_POINT_SCALE * self.unigrams.n_tokens, 1)
        unknown_mass = total - int(self.discounted(1, distinct_counts) @ n_words)
        return np.where(counts > 0, self.discounted(1, counts), unknown_mass) / total

    @property
    def _n_words_per_shard(self) -> int:
        return math.ceil((FIRST_WORD + self.unigrams.n_words) / self.placement.n_shards)

    def _usual_masses(self, order: int) -> np.ndarray:
        """Return the masses of an n-gram seen once, the baseline that sent masses are XORed with."""
        return self.discounted(
            np.array([[order], [order - 1]]), np.ones((2, 1), np.int64)
        )

    def _levels(self, payload: pa.Array) -> list[Level]:
        rows = ngrams.deserialize_ngrams(payload, self.settings.order)
        return ngrams.build_ngram_levels(rows, self.placement, self.settings.min_count)

    def _are_events(self, level: Level, shard_id: int) -> np.ndarray:
        """Return a mask of n-grams that predict a token, excluding replicas of other shards' hot bigrams."""
        is_event = level.grams[0] != START
        if len(level.grams) == 2:
            is_event &= self.placement.shard_of(level.grams) == shard_id
        return is_event

    def _requests(self, grams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return deduplicated requests and the indices of each n-gram's full, unigram and bigram request."""
        distinct_grams, gram_idx = ngrams.distinct(grams)
        words, word_idx = ngrams.distinct(grams[:1])
        hot_idx = np.flatnonzero(self.placement.hot_places(grams) >= 0)
        bigram_idx = gram_idx.copy()
        hot_bigrams, inverse = ngrams.distinct(grams[:2].take(hot_idx, axis=1))
        bigram_idx[hot_idx] = distinct_grams.shape[1] + words.shape[1] + inverse
        requests = np.hstack(
            [
                distinct_grams,
                *(
                    ngrams.pad_ngrams(short_grams, len(grams))
                    for short_grams in (words, hot_bigrams)
                ),
            ]
        )
        return requests, gram_idx, distinct_grams.shape[1] + word_idx, bigram_idx

    def _send(self, sender: int, rows: np.ndarray) -> pa.RecordBatch:
        sort_order, group_starts, shard_ids = group_by_destination(
            self.placement.shard_of(rows[: self.settings.order])
        )
        return pa.record_batch(
            {
                "shard": shard_ids,
                "sender": np.full(len(shard_ids), sender),
                "n_rows": np.diff(group_starts, append=len(sort_order)),
                "payload": pack(rows.take(sort_order, axis=1), group_starts),
            }
        )


def _build_partitioner(
    corpus: TokenBlocks, unigrams: UnigramCounts, shard_tokens: int
) -> NgramPartitioner:
    """Build a partitioner for the corpus, with exact counts of its hot bigrams.

    A bigram is hot if it would fill half a shard. The threshold is raised for very large corpora
    so that the hot bigrams can still be broadcast.
    """
    hot_threshold = max(
        shard_tokens // 2, math.ceil(unigrams.n_tokens / MAX_BROADCAST_KEYS)
    )
    count_bigrams = partial(_count_frequent_word_bigrams, unigrams, hot_threshold)
    bigram_counts = map_in_chunks(
        corpus.table, count_bigrams, "pair long, n long", "tokens", 1
    )
    hot_bigrams = (
        bigram_counts.groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where(f"n >= {hot_threshold}")
        .toArrow()
    )
    keys = hot_bigrams["pair"].to_numpy().view(np.uint64)
    counts = hot_bigrams["n"].to_numpy()
    n_shards = math.ceil((unigrams.n_tokens + 1) / shard_tokens)
    return NgramPartitioner(n_shards, np.sort(keys), counts[np.argsort(keys)])


def _count_frequent_word_bigrams(
    unigrams: UnigramCounts, least: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    bigrams = _extract_training_ngrams(block, 2)
    distinct_counts, n_words = unigrams.spectrum()
    first_rare_id = FIRST_WORD + n_words[distinct_counts >= least].sum()
    keys = ngrams.hash_ngrams(
        bigrams.compress(bigrams.max(axis=0) < first_rare_id, axis=1)
    )
    yield pa.record_batch(
        [*np.unique(keys.view(np.int64), return_counts=True)], ["pair", "n"]
    )


def _extract_ngrams(
    block: pa.RecordBatch | pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending just before each text and at each token, plus the text lengths."""
    lengths = block["lengths"][0].values.to_numpy()
    offsets = lengths_to_offsets(lengths + n)
    tokens = np.full(offsets[-1], START)
    tokens[concat_ranges(offsets[:-1] + n, lengths)] = unpack(
        pa.array([block["tokens"][0]]), 1
    )[0]
    ends = concat_ranges(offsets[:-1] + n - 1, lengths + 1)
    return np.array([tokens[ends - lag] for lag in range(n)]), lengths


def _extract_training_ngrams(block: pa.RecordBatch, n: int) -> np.ndarray:
    grams, lengths = _extract_ngrams(block, n)
    is_training = block["is_training"][0].values.to_numpy(zero_copy_only=False)
    return grams.compress(np.repeat(is_training, lengths + 1), axis=1)


def _pieces(packets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split packets that are sorted by shard into size-bounded chunks of a single shard each."""
    for batch in packets:
        bounds = [
            *np.flatnonzero(run_start_mask(batch["shard"].to_numpy())),
            len(batch),
        ]
        for shard_batch in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            yield from (
                shard_batch[chunk]
                for chunk in split_into_chunks(shard_batch["payload"])
            )
