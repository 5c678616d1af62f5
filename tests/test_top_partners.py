"""Test the top-k similarity join against a brute-force all-pairs comparison."""

import math
import random
from functools import partial

import pytest

from starlode.functions.measures import Cosine, Jaccard
from starlode.operators.similarity import top_k_similar
from starlode.operators.top_partners import top_partners
from starlode.session import run_concurrently
from tests.helpers import (
    best_seller_ratings,
    generate_clustered_sets,
    dozen_best_seller_ratings,
    make_set_family,
    sort_rows,
    group_users_by_item,
    collect_sorted,
    count_materialized_rows,
)
from tests.plan_audit import run_with_plan_audit

REFERENCE_SIMILARITIES = {
    Jaccard: lambda a, b: len(a & b) / len(a | b),
    Cosine: lambda a, b: len(a & b) / math.sqrt(len(a) * len(b)),
}


def brute_force_top_k(sets, k, measure=Jaccard):
    """Yield each set's top k as ``(owner, neighbor_id, neighbor_rank, n_common, similarity)``."""
    for owner, members in sets.items():
        scores = {
            other: REFERENCE_SIMILARITIES[measure](members, s)
            for other, s in sets.items()
            if len(members & s) > 1
        }
        neighbors = sorted(
            scores.keys() - {owner}, key=lambda other: (-scores[other], other)
        )[:k]
        yield from (
            (owner, other, rank, len(members & sets[other]), scores[other])
            for rank, other in enumerate(neighbors, 1)
        )


def group_items_by_user(ratings):
    return group_users_by_item((item, user) for user, item, _ in ratings)


def generate_mixed_sets():
    """Generate a mix of clustered sets and sets containing 0 to 20 high-frequency members."""
    rng = random.Random(7)
    sets = generate_clustered_sets(7, n_sets=150, n_members=200)
    for owner in range(100, 400):
        popular_members = rng.sample(
            range(-20, 0), rng.choice([0, 1, 2, 3, 3, 5, 8, 14, 20])
        )
        sets[owner] = {
            *sets.get(owner, ()),
            *popular_members,
            1000 + owner // rng.randint(1, 3),
        }
    return sets


@pytest.mark.parametrize(
    "session, k, measure", [("spark", 10, Jaccard), ("strained", 2, Cosine)]
)
def test_pruning_preserves_exact_top_k(request, session, k, measure):
    sets = generate_mixed_sets()
    actual_df = run_with_plan_audit(
        top_partners,
        make_set_family(request.getfixturevalue(session), sets),
        k,
        measure(),
    )
    expected = ((*row[:2], *row[3:]) for row in brute_force_top_k(sets, k, measure))
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_excludes_pairs_with_only_one_common_member(spark):
    family = make_set_family(spark, {1: {1, 2}, 2: {2, 3}, 3: {4}})
    assert top_partners(family, 3, Jaccard()).count() == 0


def test_top_k_matches_brute_force_on_skewed_data(any_session):
    sets = group_items_by_user(row for row in best_seller_ratings(600) if row[2] != 2)
    actual_df = top_k_similar(make_set_family(any_session, sets), 10)
    assert collect_sorted(actual_df) == sort_rows(brute_force_top_k(sets, 10))


@pytest.mark.parametrize("ratings", [best_seller_ratings, dozen_best_seller_ratings])
def test_materialized_rows_scale_linearly_on_skewed_data(spark, ratings):
    def measure_materialized_rows(n_sets):
        family = make_set_family(spark, group_items_by_user(ratings(n_sets)))
        top_k_df, n_rows = count_materialized_rows(
            partial(top_partners, family, 10, Jaccard())
        )
        assert top_k_df.count() == 10 * n_sets
        return n_rows

    small_count, large_count = run_concurrently(
        spark,
        partial(measure_materialized_rows, 2000),
        partial(measure_materialized_rows, 4000),
    )
    assert small_count < large_count < 2.2 * small_count and large_count < 50 * 4000
