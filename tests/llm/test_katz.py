"""Test the sharded Katz backoff model against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starlode.llm import lexicon
from starlode.llm.katz import (
    MIN_DISCOUNT,
    FIXED_POINT_SCALE,
    KatzModel,
    KatzSettings,
    good_turing_discounts,
)
from starlode.llm.ngrams import deserialize_ngrams, merged, serialize_ngrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_prose,
    tokens,
)
from tests.plan_audit import capture_scans

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, settings):
        self.order = settings.order
        self.followers = defaultdict(dict)
        self.totals = Counter()
        for size in range(1, self.order + 1):
            counts = Counter(
                ngram[-size:] for text in texts for ngram in self.grams(text)
            )
            discounts = good_turing_discounts(
                np.bincount(list(counts.values()))[: settings.max_discounted + 2]
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                if size == 1 or count >= settings.min_count:
                    discount = (
                        discounts[min(count, len(discounts) - 1)] / FIXED_POINT_SCALE
                    )
                    self.followers[ngram[:-1]][ngram[-1]] = count - discount
        self.weight = cache(self.weight)

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokens(text) + [END]
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def weight(self, context):
        seen = self.followers[context]
        leftover_mass = 1 - sum(seen.values()) / max(self.totals[context], 1)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen) if context else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.followers[context]:
            return self.followers[context][word] / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def corpus():
    rng = random.Random(17)
    texts = [generate_prose(rng, rng.randint(1, 150)) for _ in range(120)]
    return assign_doc_ids(
        [*texts, *texts[:10], *["always the same words"] * 30, *EDGE_CASE_TEXTS * 3]
    )


def test_good_turing_discounts_match_hand_computed_values():
    count_of_counts = np.array([0, 1000, 300, 100])
    cutoff_ratio = 3 * 100 / 1000
    factors = [
        (2 * 300 / 1000 - cutoff_ratio) / (1 - cutoff_ratio),
        (3 * 100 / 600 - cutoff_ratio) / (1 - cutoff_ratio),
    ]
    expected = [
        0,
        1 - factors[0],
        2 * (1 - factors[1]),
        MIN_DISCOUNT / FIXED_POINT_SCALE,
    ]
    assert good_turing_discounts(count_of_counts) / FIXED_POINT_SCALE == pytest.approx(
        expected, abs=1 / FIXED_POINT_SCALE
    )
    assert good_turing_discounts(np.zeros(4, int)).tolist() == [0, *[MIN_DISCOUNT] * 3]


def test_probabilities_sum_to_one_in_every_context():
    model = ReferenceKatzModel([text for _, text in corpus()], KatzSettings())
    vocabulary = [*model.followers[()], UNKNOWN]
    contexts = [
        (START, START),
        ("the", "same"),
        ("of", "the"),
        (UNKNOWN, "the"),
        ("a", UNKNOWN),
    ]
    for context in contexts:
        assert sum(
            model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("strained", KatzSettings(shard_tokens=700)),
        ("strained", KatzSettings(min_count=2, shard_tokens=700)),
        ("spark", KatzSettings(order=2, min_count=1)),
        ("spark", KatzSettings(order=4, max_discounted=3, shard_tokens=2000)),
    ],
)
def test_scores_match_reference_model(request, monkeypatch, session, settings):
    monkeypatch.setattr(lexicon, "BROADCAST_WORDS", 50)
    rows = corpus()
    train_texts = [text for doc_id, text in rows if doc_id % 4]
    reference = ReferenceKatzModel(train_texts, settings)
    counts = Counter(word for text in train_texts for word in [*tokens(text), END])
    total = counts.total() + 0.1 * (len(counts) + 1)

    rows.append((None, "no id, so never learnt from"))
    docs = documents(request.getfixturevalue(session), rows)
    model = KatzModel.fit(docs, col("doc_id") % 4 != 0, settings)
    assert model.lexicon.unigrams.n_tokens == counts.total()
    actual = collect_by_doc_id(model.score())
    for doc_id, text in rows:
        doc_tokens, row = [*tokens(text), END], actual[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(word in counts for word in doc_tokens),
        )
        unigram_score = sum(
            math.log10((counts[word] + 0.1) / total) for word in doc_tokens
        )
        assert (row.unigram_score, row.score) == pytest.approx(
            (unigram_score, reference.score(text))
        )


@pytest.mark.parametrize("order", [3, 4])
def test_hot_bigram_is_distributed_across_shards(spark, order):
    rng = random.Random(16)
    texts = [
        " ".join(f"w{rng.randrange(900)} of the" for _ in range(15)) for _ in range(100)
    ]
    rows = assign_doc_ids(texts)
    settings = KatzSettings(order=order, shard_tokens=600)
    model = KatzModel.fit(documents(spark, rows), col("doc_id") % 4 != 0, settings)
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id % 4], settings
    )
    actual = collect_by_doc_id(model.score())
    assert [actual[id_].score for id_, _ in rows] == pytest.approx(
        [reference.score(x) for _, x in rows]
    )

    placement = model.estimator.placement
    payloads = model.counts.toArrow()["counts"]
    shards = (deserialize_ngrams(pa.array([payload]), order) for payload in payloads)
    n_hot_per_shard = [
        np.count_nonzero(placement.hot_places(shard) >= 0) for shard in shards
    ]
    assert placement.hot_counts.tolist() == [75 * 15]
    assert max(n_hot_per_shard) < 2 * sum(n_hot_per_shard) / placement.n_shards


def test_scoring_does_not_shuffle_model_tables(strained):
    model = KatzModel.fit(
        documents(strained, corpus()), settings=KatzSettings(shard_tokens=3000)
    )
    model_exchanges = [
        exchanges
        for names, exchanges in capture_scans(model.score)
        if names & {"counts", "weights"}
    ]
    assert len(model_exchanges) >= 2 and not any(model_exchanges)


def test_ngrams_with_large_ids_are_merged_in_order():
    rows = np.array(
        [[2**40, 5, 2**40, 5], [2**41, 7, 2**41, 7], [3, 2**42, 3, 4], [1, 2, 3, 4]]
    )
    actual = deserialize_ngrams(serialize_ngrams(merged(rows)), 3)
    assert actual.T.tolist() == [[5, 7, 4, 4], [5, 7, 2**42, 2], [2**40, 2**41, 3, 4]]


def test_singleton_ngrams_are_not_pruned_by_default(spark):
    rows = corpus()
    unpruned_model = ReferenceKatzModel(
        [text for _, text in rows], KatzSettings(min_count=1)
    )
    actual = collect_by_doc_id(KatzModel.fit(documents(spark, rows)).score())
    expected = [unpruned_model.score(text) for _, text in rows]
    assert [actual[doc_id].score for doc_id, _ in rows] == pytest.approx(expected)


def test_scores_unseen_documents_without_truncation(spark):
    rows = corpus()
    long_text = generate_prose(random.Random(18), 60_000)
    model = KatzModel.fit(documents(spark, rows))
    expected = ReferenceKatzModel([text for _, text in rows], KatzSettings()).score(
        long_text
    )
    actual = model.score(documents(spark, [(1, long_text), (1, long_text)])).collect()
    assert [row.score for row in actual] == pytest.approx([expected] * 2)


def test_empty_training_set(spark):
    model = KatzModel.fit(documents(spark, []))
    assert model.score().count() == 0
    assert model.score(documents(spark, [(1, "a b")])).first() == (
        1,
        False,
        3,
        0,
        0.0,
        0.0,
    )
