"""Compare exact and approximate similarity search with brute-force results."""

import math
from itertools import combinations
from statistics import mean

import pytest

from starlode.functions.measures import Cosine, Jaccard
from starlode.operators import lsh, similarity
from starlode.operators.copies import DuplicateSets
from starlode.plans import similarity as queries
from tests.helpers import (
    generate_clustered_sets,
    make_set_family,
    sort_rows,
    group_users_by_item,
    collect_sorted,
    read_non_null_rows,
)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def cosine(a, b):
    return len(a & b) / math.sqrt(len(a) * len(b))


def scores(sets, score_fn, threshold=0.0):
    pairs = combinations(sorted(sets), 2)
    return {
        (a, b): s for a, b in pairs if (s := score_fn(sets[a], sets[b])) >= threshold
    }


def collect_similarities(pairs_df):
    rows = pairs_df.collect()
    similarities = {row[:2]: row[-1] for row in rows}
    assert len(similarities) == len(rows)
    return similarities


def band_chance(s, n_bands=20, band_size=6):
    return 1 - (1 - s**band_size) ** n_bands


def pair_with_signature_agreement(similarities, signatures):
    """Return each pair's exact similarity and its fraction of matching signature positions."""
    return [
        (
            s,
            sum(x == y for x, y in zip(signatures[a], signatures[b], strict=True))
            / len(signatures[a]),
        )
        for (a, b), s in similarities.items()
    ]


@pytest.fixture(scope="module")
def raters(data_dir):
    return group_users_by_item(
        read_non_null_rows(data_dir, "ratings", "user_id", "item_id")
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
@pytest.mark.parametrize("measure, score", [(Jaccard, jaccard), (Cosine, cosine)])
def test_exact_join(spark, strained, ahead, measure, score, threshold):
    def run_join(measure, score, threshold):
        families = (
            make_set_family(session, generate_clustered_sets(threshold))
            for session in (spark, strained)
        )
        return [
            collect_similarities(similarity.exact_join(family, measure(threshold)))
            for family in families
        ]

    assert (
        ahead(run_join)
        == [scores(generate_clustered_sets(threshold), score, threshold)] * 2
    )


def test_exact_join_includes_large_sets_exactly_at_threshold(any_session):
    ranges = {1: range(900), 2: range(300, 1200), 3: range(601, 1501), 4: range(225)}
    sets = {set_id: set(members) for set_id, members in ranges.items()}
    family = make_set_family(any_session, sets)
    assert collect_similarities(similarity.exact_join(family, Jaccard())) == {
        (1, 2): 0.5
    }
    assert collect_similarities(similarity.exact_join(family, Cosine())) == scores(
        sets, cosine, 0.5
    )


@pytest.mark.parametrize("min_common", [1, 3])
def test_exact_join_with_many_duplicate_sets(any_session, min_common):
    sets = generate_clustered_sets(4) | {
        100 + n: {0} if n % 2 else {0, 1, 2} for n in range(60)
    }
    family = make_set_family(any_session, sets)
    assert DuplicateSets(family, min_common).are_many
    actual = collect_similarities(
        similarity.exact_join(family, Jaccard(min_common=min_common))
    )
    expected = scores(sets, jaccard, 0.5).items()
    assert actual == {
        (a, b): s for (a, b), s in expected if len(sets[a] & sets[b]) >= min_common
    }


def test_top_k_similar_with_many_duplicate_sets(any_session):
    sets = generate_clustered_sets(4) | {
        n * 2 - 20: [{0}, {0, 1}, {0, 1, 2}][n % 3] for n in range(90)
    }
    family = make_set_family(any_session, sets)
    assert DuplicateSets(family, 2).are_many
    expected = []
    for set_id, members in sets.items():
        candidates = [p for p in sets if p != set_id and len(members & sets[p]) > 1]
        top_k = enumerate(
            sorted((-jaccard(members, sets[p]), p) for p in candidates)[:4], start=1
        )
        expected += [
            (set_id, p, rank, len(members & sets[p]), -s) for rank, (s, p) in top_k
        ]
    assert collect_sorted(similarity.top_k_similar(family, 4)) == sort_rows(expected)


def test_lsh_finds_all_pairs_of_duplicate_sets(spark):
    sets = {n: {1, 2} for n in range(40)} | {99: {7}}
    family = make_set_family(spark, sets)
    expected = scores(sets, jaccard, 0.5)
    assert collect_similarities(lsh.jaccard_join(family)) == expected
    assert (
        collect_similarities(
            lsh.cosine_join(family, scheme=lsh.Hyperplanes(n_neighbors=2))
        )
        == expected
    )


def test_member_shared_by_all_sets_generates_no_candidates(spark):
    sets = {n: {-1, 3 * n, 3 * n + 1, 3 * n + 2} for n in range(2000)}
    assert similarity.prefix_candidates(
        make_set_family(spark, sets), Jaccard()
    ).isEmpty()


@pytest.mark.parametrize("arguments", [(0,), (1.1,), (0.5, 0)])
def test_invalid_measure_arguments_are_rejected(arguments):
    with pytest.raises(ValueError):
        Jaccard(*arguments)


def test_minhash_join_has_exact_scores_and_expected_recall(
    spark, strained, data_dir, raters
):
    true_pairs = scores(raters, jaccard, 0.5)
    actual = collect_similarities(queries.similar_items_jaccard_lsh(spark, data_dir))
    assert actual.items() <= true_pairs.items()
    assert {pair for pair, s in true_pairs.items() if s == 1} <= set(actual)
    assert len(actual) >= 0.9 * sum(map(band_chance, true_pairs.values()))
    assert (
        collect_similarities(queries.similar_items_jaccard_lsh(strained, data_dir))
        == actual
    )


def test_hyperplane_join_has_exact_scores_and_expected_recall(spark, data_dir, raters):
    true_pairs = scores(raters, cosine, 0.5)
    actual = collect_similarities(queries.similar_items_cosine_lsh(spark, data_dir))
    assert actual.items() <= true_pairs.items()
    assert len(actual) >= 0.97 * len(true_pairs)
    assert set(
        collect_similarities(queries.cosine_candidate_pairs(spark, data_dir))
    ) & set(true_pairs) == set(actual)

    narrow_scheme = lsh.Hyperplanes(n_neighbors=2)
    n_bits = len(narrow_scheme.prefixes(len(raters))[0])
    expected = sum(
        1 - (1 - (1 - math.acos(s) / math.pi) ** n_bits) ** 10
        for s in true_pairs.values()
    )
    count = lsh.cosine_join(
        make_set_family(spark, raters), scheme=narrow_scheme
    ).count()
    assert count == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize("n_sets, length", [(201, 1), (10**5, 9), (10**9, 23)])
def test_bucket_prefix_length_grows_with_set_count(n_sets, length):
    prefixes = lsh.Hyperplanes().prefixes(n_sets)
    assert [len(set(prefix)) for prefix in prefixes] == [length] * 10


def test_minhash_signatures_estimate_jaccard(spark, data_dir, raters):
    rows = queries.minhash_signatures(spark, data_dir).collect()
    assert {row.item_id: row.n_raters for row in rows} == {
        i: len(r) for i, r in raters.items()
    }
    signatures = {row.item_id: row.signature for row in rows}
    assert {len(signature) for signature in signatures.values()} == {120}
    estimates = pair_with_signature_agreement(scores(raters, jaccard), signatures)
    assert mean(abs(s - agreement) for s, agreement in estimates if s >= 0.5) < 0.05
    assert all(agreement == s for s, agreement in estimates if s in (0, 1))

    bands = {
        i: {(start, *signatures[i][start : start + 6]) for start in range(0, 120, 6)}
        for i in signatures
    }
    candidates = collect_similarities(queries.jaccard_candidate_pairs(spark, data_dir))
    assert candidates == scores(bands, lambda a, b: len(a & b), 1)


def test_bit_signatures_estimate_angles(spark, data_dir, raters):
    signatures = dict(
        queries.cosine_bit_signatures(spark, data_dir).drop("n_raters").collect()
    )
    assert {len(bits) for bits in signatures.values()} == {100}
    estimates = pair_with_signature_agreement(scores(raters, cosine), signatures)
    errors = [
        abs(1 - math.acos(s) / math.pi - agreement)
        for s, agreement in estimates
        if s >= 0.5
    ]
    assert mean(errors) < 0.05
    assert mean(agreement for s, agreement in estimates if s == 0) == pytest.approx(
        0.5, abs=0.02
    )


def test_recall_report_matches_lsh_results(spark, data_dir, raters):
    true_pairs = scores(raters, jaccard, 0.5)
    family = make_set_family(spark, raters)
    report = collect_sorted(queries.lsh_recall_report(spark, data_dir))
    assert [row[:2] for row in report] == [(20, 6), (30, 4), (40, 3)]
    for n_bands, band_size, *metrics in report:
        candidates = set(
            collect_similarities(
                lsh.candidate_pairs(family, lsh.MinHash(n_bands, band_size))
            )
        )
        expected = sum(band_chance(s, n_bands, band_size) for s in true_pairs.values())
        n_found = len(candidates & set(true_pairs))
        recall = n_found / len(true_pairs)
        assert metrics == pytest.approx(
            [len(true_pairs), expected, len(candidates), n_found, recall]
        )
        assert n_found == pytest.approx(expected, rel=0.1)
