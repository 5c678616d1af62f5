"""Test the iterative graph algorithms on inputs that take many iterations to converge."""

import pytest

from starlode.functions.measures import Jaccard
from starlode.operators.graph import connected_components, dense_core, similarity_groups
from starlode.operators.sets import SetFamily
from tests.helpers import (
    RATING_SCHEMA,
    sort_rows,
    group_users_by_item,
    collect_sorted,
    table,
)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges = table(spark, "id_a bigint, id_b bigint", [*chain, *star, (-2, -1)])
    components = group_users_by_item(connected_components(edges).collect())
    expected = [[-2, -1], list(range(301)), list(range(1000, 1100))]
    assert sorted(map(sorted, components.values())) == expected


def test_edges_between_duplicate_sets_are_counted_without_materializing(spark):
    duplicates = spark.range(100_000).selectExpr("id AS item", "7L AS user")
    other_items = table(
        spark, "item bigint, user bigint", [(-1, 7), (-1, 8), (-2, 8), (-3, 9)]
    )
    groups = similarity_groups(
        SetFamily.of(duplicates.union(other_items), "item", "user"), Jaccard()
    )
    assert collect_sorted(
        groups.groupBy("group_id", "group_size", "n_links").count()
    ) == sort_rows(
        [
            (-2, 100_002, 100_000, 100_000),
            (-2, 100_002, 100_001, 1),
            (-2, 100_002, 1, 1),
            (-3, 1, 0, 1),
        ]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_dense_core_iteratively_prunes_low_degree_nodes(
    strained, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("starlode.operators.graph.MAX_BROADCAST_KEYS", broadcast_limit)
    core = [(user, item, 5) for user in (-1, 0) for item in (-1, 0)]
    chain = [(user, item, 1) for user in range(1, 5) for item in (user - 1, user)]
    actual = dense_core(table(strained, RATING_SCHEMA, core + chain), min_ratings=2)
    assert collect_sorted(actual) == sort_rows(core)
    assert dense_core(
        table(strained, RATING_SCHEMA, core + chain), min_ratings=3
    ).isEmpty()
