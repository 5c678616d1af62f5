"""Test the toxicity and quality classifiers on held-out data and against NumPy references."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from starlode.llm import queries
from starlode.llm.corpus import LabeledSample, fit_on_sample, load
from starlode.llm.quality_classifier import QualityClassifier, term_frequencies
from starlode.llm.toxicity import N_BUCKETS, Bags, ToxicityModel, TrainingSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_corrupted_text,
    assign_doc_ids,
    generate_prose,
    words,
)

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["snorfblat", "gritchwump", "phlegmoth"]
MISSPELLED_INSULTS = ["snorfblatt", "gritchwumpz", "fhlegmoth", "SNORFBLAT!!"]


def generate_toxic_text(rng, insults):
    return " ".join(rng.sample(words(rng, 80) + rng.choices(insults, k=3), 83))


def make_labeled_sample(positives, negatives):
    labels = np.repeat([1, 0], [len(positives), len(negatives)])
    return LabeledSample(pa.array([*positives, *negatives], pa.string()), labels)


def scores(spark, model, texts):
    rows = assign_doc_ids(texts)
    rows_by_id = collect_by_doc_id(
        documents(spark, rows).select("doc_id", model.score(spark).alias("score"))
    )
    return np.array([rows_by_id[doc_id].score for doc_id, _ in sorted(rows)])


@pytest.fixture(scope="module")
def toxicity():
    rng = random.Random(11)
    toxic = [generate_toxic_text(rng, INSULTS) for _ in range(40)]
    return ToxicityModel.fit(
        make_labeled_sample(toxic, ["", *(generate_prose(rng, 80) for _ in range(300))])
    )


@pytest.fixture(scope="module")
def quality():
    rng = random.Random(12)
    clean = [generate_prose(rng, rng.randint(10, 400)) for _ in range(150)]
    return QualityClassifier.fit(
        make_labeled_sample(
            clean, ["", *(generate_corrupted_text(rng, kind) for kind in range(40))]
        )
    )


def test_toxicity_flags_unseen_misspellings_but_not_clean_text(spark, toxicity):
    rng = random.Random(13)
    toxic = [generate_toxic_text(rng, [word]) for word in INSULTS + MISSPELLED_INSULTS]
    clean = [*(generate_prose(rng, n) for n in (10, 80, 80, 100_000)), *EDGE_CASE_TEXTS]
    actual = scores(spark, toxicity, toxic + clean)
    assert ((actual >= 0) & (actual <= 1)).all()
    assert (actual >= 0.5).tolist() == [True] * len(toxic) + [False] * len(clean)


def test_toxicity_does_not_truncate_long_text(toxicity):
    text = generate_prose(random.Random(14), 50_000)
    assert toxicity.probabilities(pa.array([text + " snorfblat" * 2500]))[0] > 0.5


def test_toxicity_forward_pass_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        *(rng.normal(size=shape) for shape in [(N_BUCKETS, 2), (2, 2), 2])
    )
    texts = pa.array(["Abcd é abcd"])
    buckets = np.concatenate(
        [Bags.of(pa.array([word])).buckets for word in ["abcd", "é", "abcd"]]
    )
    assert len(buckets) == 2 * (4 + 3 + 2) + 1
    exp_logits = np.exp(
        model.embeddings[buckets].mean(axis=0) @ model.weights + model.biases
    )
    assert model.probabilities(texts)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum()
    )

    gradients = model.gradients([(Bags.of(texts), np.array([[0.0, 1.0]]))])
    parameters = [model.embeddings, model.weights, model.biases]
    for param, grad, index in zip(parameters, gradients, [(buckets[0], 1), (1, 0), 1]):
        base_loss = -np.log(model.probabilities(texts)[0])
        param[index] += 1e-6
        loss_delta = -np.log(model.probabilities(texts)[0]) - base_loss
        assert loss_delta / 1e-6 == pytest.approx(grad[index], rel=1e-3)


def test_training_matches_adam_on_dense_ngram_matrix():
    def char_ngrams(word):
        return [word[i : i + n] for n in (3, 4, 5) for i in range(len(word) - n + 1)]

    texts = ["you snorf", "snorfy day", "good day", "good you", "a day"]
    labels = [1, 1, 0, 0, 0]
    bags = [
        Counter(x for word in text.split() for x in char_ngrams(f" {word} "))
        for text in texts
    ]
    counts = np.array(
        [[bag[ngram] for ngram in sorted(sum(bags, Counter()))] for bag in bags]
    )
    freqs = counts / counts.sum(axis=1, keepdims=True)
    targets = np.eye(2)[labels]

    by_class = targets.T @ counts
    totals = by_class.sum(axis=1) + 1
    abs_log_ratio = abs(
        np.log((by_class[1] + 10) / (by_class[0] * totals[1] / totals[0] + 10))
    )
    lr_scales = [(abs_log_ratio / abs_log_ratio.max())[:, None] ** 4, 1, 0.2]
    weights = 10 * np.random.default_rng(0).normal(size=(4, 2))
    params = [np.zeros((counts.shape[1], 4)), weights, np.log(targets.sum(axis=0) + 1)]

    def predict_proba():
        exp_logits = np.exp(freqs @ params[0] @ params[1] + params[2])
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    grad_history = []
    for step in range(4):
        errors = predict_proba() - targets
        grads = (
            freqs.T @ errors @ params[1].T,
            (freqs @ params[0]).T @ errors,
            errors.sum(0),
        )
        grad_history.insert(0, grads)
        for i, param_grads in enumerate(map(np.array, zip(*grad_history))):
            first_moment = np.average(
                param_grads, axis=0, weights=0.8 ** np.arange(step + 1)
            )
            second_moment = np.average(
                param_grads**2, axis=0, weights=0.9 ** np.arange(step + 1)
            )
            params[i] = params[i] - 0.02 * lr_scales[i] * first_moment / (
                np.sqrt(second_moment) + 1e-9
            )

    model = ToxicityModel.fit(
        make_labeled_sample(texts[:2], texts[2:]), TrainingSettings(4, 4, 0.02)
    )
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        predict_proba()[:, 1], abs=1e-4
    )


def test_latent_space_matches_full_svd():
    rng = random.Random(17)
    sample = make_labeled_sample(
        [generate_prose(rng, 80) for _ in range(30)],
        [generate_corrupted_text(rng, k) for k in range(10)],
    )
    tf = term_frequencies(sample.texts)
    tfidf = tf * (1 + np.log(41 / (1 + (tf > 0).sum(axis=0))))
    u, singular_values, _ = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), False
    )
    latent = u[:, :6] * singular_values[:6]
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    examples = QualityClassifier.fit(sample, n_topics=6).examples
    assert examples @ examples.T == pytest.approx(latent @ latent.T, abs=1e-6)


def test_duplicate_rows_get_identical_scores(spark, toxicity, quality):
    docs = documents(spark, [(1, "The snorfblat of it all.")] * 4 + [(None, None)] * 2)
    counts_df = docs.groupBy(
        "doc_id", toxicity.score(spark), quality.score(spark)
    ).count()
    assert {row.doc_id: row["count"] for row in counts_df.collect()} == {1: 4, None: 2}


def test_quality_rejects_unseen_corrupted_text_and_accepts_prose(spark, quality):
    rng = random.Random(15)
    clean = [generate_prose(rng, n) for n in (12, 50, 500, 100_000)]
    corrupted = [generate_corrupted_text(rng, k) for k in range(12)]
    actual = scores(spark, quality, [*clean, *corrupted, *EDGE_CASE_TEXTS])
    assert (actual[: len(clean + corrupted)] >= 0.3).tolist() == [True] * len(clean) + [
        False
    ] * len(corrupted)
    assert ((actual >= 0) & (actual <= 1)).all()
    assert actual[len(clean + corrupted)] == quality.labels.mean()


def test_votes_match_exact_knn():
    rng = random.Random(16)
    texts = [generate_prose(rng, 60) for _ in range(90)]
    model = QualityClassifier.fit(make_labeled_sample(texts[:30], texts[30:60]))
    unseen = pa.array(texts[60:])
    for vector, score in zip(
        term_frequencies(unseen) @ model.projection, model.vote(unseen)
    ):
        cosines = model.examples @ vector / np.linalg.norm(vector)
        neighbors = np.argsort(-cosines)[: model.n_neighbors]
        expected = np.average(model.labels[neighbors], weights=cosines[neighbors])
        assert score.as_py() == pytest.approx(expected, abs=1e-6)


def test_vote_includes_all_tied_neighbors():
    model = QualityClassifier.fit(
        make_labeled_sample(["the same"] * 9, ["the same"] * 3), n_neighbors=2
    )
    assert model.vote(pa.array(["the same"])).to_pylist() == [0.75]


@pytest.mark.parametrize("kind", [ToxicityModel, QualityClassifier])
def test_handles_empty_and_single_class_samples(spark, kind):
    assert scores(
        spark, kind.fit(make_labeled_sample([], [])), ["text", None]
    ).tolist() == [0.5, 0.5]
    assert (
        scores(spark, kind.fit(make_labeled_sample(["a", "b"], [])), ["text", None])
        > 0.5
    ).all()
    assert len(scores(spark, kind.fit(make_labeled_sample([""], [""])), [])) == 0


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i, "x" * (900 if i % 5 == 0 else 10)) for i in range(50)] * 2
    )
    rows = [(i, i % 2) for i in range(48)] + [(48, None), (49, 7), (None, 1), (99, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, label int")
    draw_sample = partial(fit_on_sample, lambda sample: sample)
    assert sorted(draw_sample(docs, labels).labels) == [0] * 24 + [1] * 24
    first, second = (draw_sample(docs.repartition(n), labels, 20, 800) for n in (1, 5))
    assert first.texts == second.texts and (first.labels == second.labels).all()
    assert (
        10 <= len(first.labels) <= 20 and sum(map(len, first.texts.to_pylist())) <= 800
    )
    assert len(draw_sample(documents(spark, []), labels).labels) == 0


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_predictions_match_labels(spark, data_dir, query, label):
    labels = load(spark, data_dir, "labels")
    held_out = query(spark, data_dir).where("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy(label).avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.1
