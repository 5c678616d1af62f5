"""Test quality metrics against a Python reference, and filtering on prose and corrupted text."""

import math
import random
import unicodedata
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import expr, lit

from starlode.llm.corpus import load
from starlode.llm.quality_rules import (
    LanguageProfile,
    QualityRules,
    apply_rules,
    fit_language_profiles,
)
from starlode.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_corrupted_text,
    assign_doc_ids,
    generate_prose,
    split,
    words,
)
from tests.plan_audit import get_physical_plan


def reference_base_counts(text):
    tokens, text = split(text), text or ""
    lines = [line for line in text.split("\n") if split(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(tokens),
        len("".join(tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def jensen_shannon_distance(p, q):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


def test_ngrams_are_compared_by_word_without_concatenation(spark):
    rows = [(1, "ab c d e f a bc d e f"), (2, "a b c d e x a b c d e")]
    result_df = apply_rules(documents(spark, rows), [])
    assert {
        doc_id: row.n_repeat_words
        for doc_id, row in collect_by_doc_id(result_df).items()
    } == {1: 0, 2: 10}
    assert "concat_ws( ," not in get_physical_plan(result_df)


def test_counts_and_base_rules_without_language_profiles(spark):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices("aab#é   \n\r", k=rng.randint(1, 150))) for _ in range(150)
    ]
    text_at_threshold = " ".join(["v w x y z"] * 2 + [f"u{i}" for i in range(40)])
    boundary_texts = [
        "a a a a a",
        "a a a a a a",
        text_at_threshold,
        generate_prose(rng, 50_000),
    ]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, *random_texts, *boundary_texts])
    actual = collect_by_doc_id(
        apply_rules(documents(spark, [*rows, rows[0], (None, "x")]), [])
    )
    for doc_id, text in [*rows, (None, "x")]:
        assert actual[doc_id][1:7] == reference_base_counts(text)
        assert actual[doc_id].kept != actual[doc_id].base_failed


def test_distances_match_hand_computed_values(spark):
    near_profile = LanguageProfile(
        "near", [0.6, 0.2, 0.1, 0.05, 0.05, 0.0], ["ab", "zz"], [0.3, 0.2, 0.5]
    )
    far_profile = LanguageProfile(
        "far", [0.0, 0.0, 0.0, 1.0, 0.0, 0.0], ["c", "yy"], [0.0, 1.0, 0.0]
    )
    rules = QualityRules(min_words=1, min_characters=1, min_sample=1)
    row = apply_rules(
        documents(spark, [(1, "Ab ab c, 1#")]), [far_profile, near_profile], rules
    ).first()
    assert row.nearest_lang == "near"
    class_freqs = [count / 11 for count in (4, 3, 1, 1, 1, 1)]
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance(class_freqs, near_profile.class_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([1 / 4, 0, 3 / 4], near_profile.word_shares)
    )


def test_keeps_prose_of_any_length_and_rejects_low_quality_text(spark):
    rng = random.Random(8)
    prose_texts = [
        generate_prose(rng, rng.choice([12, 25, 40, 100, 1000])) for _ in range(150)
    ]
    keywords = " ".join(word for word in words(rng, 400) if len(word) > 4)
    rows = assign_doc_ids(
        [
            *prose_texts,
            *(generate_corrupted_text(rng, kind) for kind in range(20)),
            keywords,
            *EDGE_CASE_TEXTS,
        ]
    )
    docs_df = documents(spark, rows)
    profiles = fit_language_profiles(docs_df)
    assert [profile.lang for profile in profiles] == [None, "xx"]
    assert {"the", "of", "and"} <= set(profiles[1].words)
    result_df = apply_rules(docs_df, profiles)
    actual = collect_by_doc_id(result_df)
    assert {text for doc_id, text in rows if actual[doc_id].kept} == set(prose_texts)


def class_shares(text):
    def classify_char(char):
        category = unicodedata.category(char)
        class_matches = [
            category in ("Ll", "Lo", "Lm") or category[0] == "M",
            char in " \t\n\x0b\x0c\r",
            category[0] == "L",
            category[0] == "N",
            char in ".,;:?'\"()、。，" or category in ("Pd", "Pi", "Pf"),
        ]
        return [*class_matches, True].index(True)

    counts = Counter(map(classify_char, text))
    return [counts[i] / len(text) for i in range(6)]


def word_shares(counts, top_words):
    top_counts = [counts[word] for word in top_words]
    return [n / counts.total() for n in [*top_counts, counts.total() - sum(top_counts)]]


def test_profiles_and_filter_results_match_python_reference(spark):
    rng = random.Random(9)
    texts = [generate_prose(rng, rng.choice([12, 25, 60, 300])) for _ in range(80)]
    texts += [
        f"{generate_prose(rng, 200)} {generate_corrupted_text(rng, n, 10 * n)}"
        for n in range(40)
    ]
    training_texts = [text for text in texts if len(text) >= 100]
    medians = [
        median(round(x, 3) for x in freqs)
        for freqs in zip(*map(class_shares, training_texts))
    ]
    counts = Counter(word for text in training_texts for word in split(text))
    top_words = sorted(sorted(counts, key=lambda word: (-counts[word], word))[:16])

    docs_df = documents(spark, [(7 * i + 1, text) for i, text in enumerate(texts)])
    (profile,) = fit_language_profiles(docs_df)
    assert profile.words == top_words
    assert profile.word_shares == pytest.approx(word_shares(counts, top_words))
    assert profile.class_shares == pytest.approx(
        [x / sum(medians) for x in medians], abs=1e-3
    )

    def passes_distance_check(observed, expected, threshold, n, min_samples):
        sampling_bias = (len(expected) - 1) / (8 * math.log(2) * n)
        return (
            n < min_samples
            or jensen_shannon_distance(observed, expected) ** 2
            <= threshold**2 + sampling_bias
        )

    actual = collect_by_doc_id(apply_rules(docs_df, [profile]))
    for i, text in enumerate(texts):
        word_counts = Counter(split(text))
        assert actual[7 * i + 1].kept == (
            not reference_base_counts(text)[-1]
            and passes_distance_check(
                class_shares(text), profile.class_shares, 0.2, len(text), 100
            )
            and passes_distance_check(
                word_shares(word_counts, top_words),
                profile.word_shares,
                0.25,
                word_counts.total(),
                30,
            )
        )


def test_rare_languages_are_pooled_to_avoid_fitting_profiles_to_noise(spark):
    rng = random.Random(10)
    rows = [
        (i, generate_corrupted_text(rng, 0) if i < 5 else generate_prose(rng, 40))
        for i in range(1105)
    ]
    docs_df = documents(spark, rows).withColumn("lang", lit("xx"))

    relabelled_df = docs_df.withColumn("lang", expr("if(doc_id = 0, 'und', lang)"))
    profiles = fit_language_profiles(relabelled_df)
    assert [profile.lang for profile in profiles] == ["xx"]
    assert (
        apply_rules(relabelled_df.where("doc_id < 5"), profiles).where("kept").count()
        == 0
    )

    high_cardinality_df = docs_df.withColumn(
        "lang", expr("string(if(doc_id < 1001, doc_id, doc_id % 2))")
    )
    profiles = fit_language_profiles(high_cardinality_df, max_languages=1)
    assert [profile.lang for profile in profiles] == [None, "0"]


def test_nearest_language_ties_are_broken_by_name(spark):
    tied_profiles = [
        LanguageProfile(lang, [0.8, 0.2, 0, 0, 0, 0], ["ab"], [0.5, 0.5])
        for lang in ("b", "a")
    ]
    assert (
        apply_rules(documents(spark, [(1, "ab cd " * 40)]), tied_profiles)
        .first()
        .nearest_lang
        == "a"
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert apply_rules(docs_df, fit_language_profiles(docs_df)).count() == 0


def test_filter_results_agree_with_quality_labels(spark, data_dir):
    result_df = quality_verdicts(spark, data_dir).where("NOT base_failed")
    labelled_df = result_df.join(load(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
