"""Tests for neighbor search on inputs where enumerating all candidates would be quadratic."""

import random
from functools import partial
from unittest.mock import patch

import pytest

from starlode.functions.ratings import MeanMode
from starlode.operators import bundles, neighbor_blocks, neighbor_search, pair_weights
from starlode.operators.cooccurrence import correlate_pairs, correlations
from starlode.operators.early_stopping import meet_in_order
from starlode.operators.neighbor_search import correlatable_candidates
from starlode.operators.neighborhood import ItemBasedModel, UserBasedModel
from starlode.operators.sets import SetFamily
from starlode.plans import neighborhood, neighborhood_sql
from starlode.plans.ratings import load_training
from starlode.session import run_concurrently
from tests.awkward_tables import write_warehouse
from tests.helpers import (
    RATING_SCHEMA,
    best_seller_ratings,
    dozen_best_seller_ratings,
    collect_sorted,
    count_materialized_rows,
    table,
)
from tests.plan_audit import run_with_plan_audit
from tests.sql_check import assert_same_table, run_sql


def test_sharing_only_one_popular_item_generates_no_pairs(spark):
    popular_df = spark.range(10, 100_000).selectExpr(
        "id AS user_id", "0L AS item_id", "5 AS rating"
    )
    correlated_df = table(
        spark, RATING_SCHEMA, [(1, 0, 5), (1, 1, 1), (1, 2, 4), (2, 1, 2), (2, 2, 5)]
    )
    model = UserBasedModel(popular_df.union(correlated_df), MeanMode.EXACT)
    assert collect_sorted(correlations(model.family, weight=MeanMode.EXACT)) == [
        (1, 2, 2, 1.0)
    ]

    targets = (
        spark.range(-100_000, 3)
        .where("id != 1")
        .selectExpr("id AS user_id", "0L AS item_id")
    )
    assert collect_sorted(model.predict(targets).where("prediction != 3")) == [
        (2, 0, 6.0)
    ]
    assert collect_sorted(model.predict(targets, clamp=True, drop_unknown=True)) == [
        (2, 0, 5.0)
    ]


def test_pruning_identical_users_preserves_neighbors(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (user, item, rng.choice([1, 5])) for user in range(400) for item in range(3)
    ]
    holdout = [rows[3 * user + user % 3] for user in range(0, 400, 4)]
    ratings = [(line_no, *row) for line_no, row in enumerate(rows)]
    warehouse_dir = write_warehouse(tmp_path, {"ratings": ratings, "holdout": holdout})
    actual = neighborhood.user_neighbors(spark, warehouse_dir).toArrow()
    assert_same_table(actual, run_sql(neighborhood_sql.USER_NEIGHBORS, warehouse_dir))

    family = UserBasedModel(load_training(spark, warehouse_dir)).family
    targets = table(spark, "owner bigint, member bigint", holdout)
    assert (
        correlatable_candidates(family, targets, k=3).count() <= len(holdout) * 16 * 4
    )


def test_neighbors_match_sql_with_several_popular_items(
    any_session, tmp_path, monkeypatch
):
    """The large page size disables early stopping, so all targets use the grouped search."""
    monkeypatch.setattr(neighbor_search, "page_size", lambda k: 10**6)
    rows = best_seller_ratings(1100)
    holdout = [(u, i, rating) for u, i, rating in rows if u % 4 == 0 and i == u % 3]
    ratings = [(line_no, *row) for line_no, row in enumerate(rows)]
    warehouse_dir = write_warehouse(tmp_path, {"ratings": ratings, "holdout": holdout})
    actual = neighborhood.user_neighbors(any_session, warehouse_dir).toArrow()
    assert_same_table(actual, run_sql(neighborhood_sql.USER_NEIGHBORS, warehouse_dir))


def test_candidate_count_scales_linearly_with_three_popular_items(spark):
    def count_candidates(n_users):
        holdout_keys = {(user, user % 3) for user in range(0, n_users, 4)}
        rows = [
            row for row in best_seller_ratings(n_users) if row[:2] not in holdout_keys
        ]
        family = UserBasedModel(table(spark, RATING_SCHEMA, rows)).family
        targets = table(spark, "owner bigint, member bigint", holdout_keys)
        return correlatable_candidates(family, targets, k=3).count()

    small, large = run_concurrently(
        spark, partial(count_candidates, 2000), partial(count_candidates, 4000)
    )
    assert 1.5 * small < large < 2.2 * small


def test_early_stopping_preserves_neighbors(any_session, tmp_path):
    """Only the last users give ratings of 0 and 10, so some targets stop late or never."""
    rows = dozen_best_seller_ratings(900)
    rows = [
        (u, i, {1: 0, 5: 10}.get(stars, stars) if u > 800 else stars)
        for u, i, stars in rows
    ]
    ratings = [(line_no, *row) for line_no, row in enumerate(rows)]
    warehouse_dir = write_warehouse(
        tmp_path, {"ratings": ratings, "holdout": rows[::18]}
    )
    with patch.object(
        neighbor_search, "meet_in_order", wraps=meet_in_order
    ) as early_stopping_spy:
        actual = run_with_plan_audit(
            neighborhood.user_neighbors, any_session, warehouse_dir
        ).toArrow()
    assert early_stopping_spy.called
    assert_same_table(actual, run_sql(neighborhood_sql.USER_NEIGHBORS, warehouse_dir))


def test_comparison_count_scales_linearly_with_twelve_popular_items(spark):
    def measure_search_cost(n_users):
        rows = dozen_best_seller_ratings(n_users)
        family = UserBasedModel(
            table(spark, RATING_SCHEMA, set(rows) - set(rows[::24]))
        ).family
        targets = table(spark, "owner bigint, member bigint", rows[::24])
        search = partial(correlatable_candidates, family, targets, k=3)
        candidates, n_comparisons = count_materialized_rows(
            search, having=["neighbor", "id_a"]
        )
        return candidates.count(), n_comparisons

    small, large = run_concurrently(
        spark, partial(measure_search_cost, 4000), partial(measure_search_cost, 8000)
    )
    assert all(
        1.5 * before < after < 2.3 * before for before, after in zip(small, large)
    )
    assert large[0] < 8000


def test_target_is_resolved_after_k_perfect_weights_or_full_scan(spark):
    """Users 0, 40, 80, etc. correlate perfectly with user 1000; none do with 1001 or 1002."""
    rows = [
        (u, i, r) for u in range(200) for i, r in enumerate([5, 1, 2 if u % 40 else 5])
    ]
    rows += [
        (1000, 1, 1),
        (1000, 2, 5),
        *((u, i, 7 - 2 * i) for u in (1001, 1002) for i in (1, 2)),
    ]
    family = UserBasedModel(table(spark, RATING_SCHEMA, rows)).family
    schema = "owner bigint, member bigint, n_holders bigint, patience bigint"
    targets = table(
        spark, schema, [(1000, 0, 200, 96), (1001, 0, 200, 96), (1002, 0, 200, 200)]
    )
    candidates, resolved_targets = meet_in_order(family, targets, 2, MeanMode.TRUNCATED)
    assert collect_sorted(resolved_targets) == [(1000, 0), (1002, 0)]
    actual = collect_sorted(candidates.select("owner", "neighbor"))
    assert actual == [(1000, 0), (1000, 40), (1002, 1), (1002, 2)]


def test_weights_fall_back_to_joins_only_for_heavy_user_pairs(strained):
    """User 0 has more ratings than fit in one slice, and user 99 has none."""
    rng = random.Random(6)
    keys = [(u, i) for u in range(30) for i in rng.sample(range(12), 6 if u else 12)]
    model = UserBasedModel(
        table(strained, RATING_SCHEMA, [(*key, rng.randint(1, 5)) for key in keys])
    )
    pairs = [(a, b) for a in range(30) for b in [*range(a + 1, 30), 99]]
    schema = "user_id bigint, item_id bigint, neighbor_id bigint, value int"
    symmetric_candidates = [
        (a, 50, b, 1) for pair in pairs for a, b in (pair, pair[::-1])
    ]
    with patch.object(
        SetFamily, "shared_cells", wraps=model.family.shared_cells
    ) as join_spy:
        actual = model.best_of(table(strained, schema, symmetric_candidates), k=30)
    assert collect_sorted(join_spy.call_args.args[0].select("id_a").distinct()) == [
        (0,)
    ]

    pairs_df = table(strained, "id_a bigint, id_b bigint", pairs)
    weights = correlate_pairs(model.family, pairs_df, model.means).collect()
    expected = [(*pair, n, w) for a, b, n, w in weights for pair in [(a, b), (b, a)]]
    actual = actual.select("user_id", "neighbor_id", "n_common", "weight")
    assert len(expected) > 400 and sorted(collect_sorted(actual)) == sorted(expected)


def test_equal_half_star_ratings_correlate_with_truncated_means(spark):
    rows = [(user, item, 4.5) for user in (1, 2) for item in (1, 2)]
    rows += [(user, 0, 5.0) for user in range(2, 30)]
    training = table(spark, "user_id bigint, item_id bigint, rating double", rows)
    targets = table(spark, "user_id bigint, item_id bigint", [(1, 0)])
    assert collect_sorted(
        UserBasedModel(training).neighbors(targets)["neighbor_id", "weight"]
    ) == [(2, 1.0)]


def test_supports_half_star_ratings_and_string_ids(spark):
    rows = [
        ("a", "x", 4.5),
        ("a", "y", 4.0),
        ("b", "x", 1.5),
        ("b", "y", 2.5),
        ("c", "x", 3.5),
    ]
    model = ItemBasedModel(
        table(spark, "user_id string, item_id string, rating double", rows), "exact"
    )
    targets = table(
        spark, "user_id string, item_id string", [("a", "z"), ("c", "y"), ("d", "x")]
    )
    assert collect_sorted(model.predict(targets)) == [
        ("a", "z", 4.25),
        ("c", "y", 3.5),
        ("d", "x", 3.0),
    ]


def generate_clustered_ratings(n_users):
    """Generate clusters of 40 users and 20 items. Item -1 is popular; user 0 rates every item."""
    rng = random.Random(n_users)
    keys = {
        (u, u // 40 * 20 + i)
        for u in range(n_users)
        for i in rng.sample(range(20), u % 9)
    }
    keys |= {(u, -1) for u in range(0, n_users, 2)} | {
        (0, i) for i in range(n_users // 2)
    }
    return [(*key, rng.randint(1, 5)) for key in sorted(keys)]


def test_search_materializes_only_selected_neighbors(spark):
    rows = generate_clustered_ratings(400)
    model = UserBasedModel(table(spark, RATING_SCHEMA, set(rows) - set(rows[::10])))
    search = partial(model.neighbors, table(spark, RATING_SCHEMA, rows[::10]))
    neighbors, n_materialized = count_materialized_rows(search, having=["value"])
    assert n_materialized == neighbors.count() > 200


def test_user_based_prediction_does_not_materialize_set_fingerprints(spark):
    rows = generate_clustered_ratings(80)
    model = UserBasedModel(table(spark, RATING_SCHEMA, rows[10:]))
    targets = table(spark, RATING_SCHEMA, rows[:10])
    assert count_materialized_rows(
        lambda: model.predict(targets).count(), ["fingerprint"]
    ) == (10, 0)


@pytest.mark.parametrize(
    "kind, largest",
    [(UserBasedModel, 1024), (ItemBasedModel, 1024), (UserBasedModel, 2)],
)
def test_block_search_matches_full_scan(strained, tmp_path, monkeypatch, kind, largest):
    """A tiny block size produces more than 64 blocks, all too small for the heavy user."""
    monkeypatch.setattr(bundles, "LARGEST_BLOCK", largest)
    monkeypatch.setattr(neighbor_blocks, "LARGEST_BLOCK", largest)
    monkeypatch.setattr(neighbor_blocks, "_PARTY_BYTES", 1)
    monkeypatch.setattr(pair_weights, "_LOOKUPS", 16)
    rows = [row for row in generate_clustered_ratings(240) if row[0] or row[1] < 60]
    ratings = [(line_no, *row) for line_no, row in enumerate(rows)]
    holdout = [*rows[::7], (999, 1, 5), (1, 999, 5)]
    warehouse_dir = write_warehouse(tmp_path, {"ratings": ratings, "holdout": holdout})
    query = neighborhood.user_neighbors
    sql = neighborhood_sql.USER_NEIGHBORS
    if kind is ItemBasedModel:
        query = neighborhood.item_neighbors
        sql = neighborhood_sql.ITEM_NEIGHBORS
    assert_same_table(
        run_with_plan_audit(query, strained, warehouse_dir).toArrow(),
        run_sql(sql, warehouse_dir),
    )


@pytest.mark.parametrize("largest", [1024, 5])
def test_block_weights_match_join_weights_for_given_pairs(
    strained, monkeypatch, largest
):
    monkeypatch.setattr(neighbor_blocks, "LARGEST_BLOCK", largest)
    rows = generate_clustered_ratings(160)
    model = ItemBasedModel(table(strained, RATING_SCHEMA, set(rows) - set(rows[::7])))
    targets = table(strained, RATING_SCHEMA, rows[::7])
    pair_rows = [(a, b) for a in range(80) for b in (-1, a, a + 1, a + 2, a + 5)]
    pairs = table(strained, "id_a bigint, id_b bigint", pair_rows)
    actual = model.neighbors(targets, pairs=pairs)
    expected = collect_sorted(
        model.best_of(model.listed_candidates(targets, pairs), 3)[actual.columns]
    )
    assert len(expected) > 50 and collect_sorted(actual) == expected
