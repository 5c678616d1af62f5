"""Test frequent itemset mining against a brute-force reference implementation."""

import math
import random
from itertools import combinations

import pytest

from starlode.jobs.reports import publish_itemsets_by_category
from starlode.operators import apriori
from starlode.operators.frequent_pairs import frequent_pairs
from starlode.operators.itemsets import frequent_itemsets, sample_baskets
from starlode.plans.itemsets import sampled_frequent_sets
from starlode.sources.tables import load_table
from tests.helpers import (
    generate_clustered_sets,
    make_set_family,
    build_inverted_index,
    group_users_by_item,
    read_non_null_rows,
    table,
)


def brute_force_itemsets(baskets, min_support):
    baskets_by_item = build_inverted_index(baskets)
    frequent_items = sorted(
        item for item in baskets_by_item if len(baskets_by_item[item]) >= min_support
    )
    level, supports = {(item,): baskets_by_item[item] for item in frequent_items}, {}
    while level:
        supports.update({items: len(basket_ids) for items, basket_ids in level.items()})
        level = {
            (*items, item): shared_ids
            for items, basket_ids in level.items()
            for item in frequent_items
            if item > items[-1]
            and len(shared_ids := basket_ids & baskets_by_item[item]) >= min_support
        }
    return supports


def collect_supports(itemsets):
    rows = itemsets.collect()
    supports = {tuple(row["items"]): row.support for row in rows}
    assert len(supports) == len(rows)
    return supports


def generate_skewed_baskets(seed):
    """Generate small random baskets, most sharing one hot item, plus three with every item."""
    rng = random.Random(seed)
    baskets = {
        n: {*rng.sample(range(22), rng.randint(1, 6)), n % 4 and 99} for n in range(150)
    }
    return baskets | {n: {*range(22), 99} for n in (-1, -2, -3)}


@pytest.mark.parametrize("min_support", [5, 12])
def test_mining_handles_large_baskets(any_session, min_support):
    baskets = generate_skewed_baskets(min_support)
    actual = frequent_itemsets(
        make_set_family(any_session, build_inverted_index(baskets)), min_support
    )
    assert collect_supports(actual) == brute_force_itemsets(baskets, min_support)


def test_mining_handles_itemsets_too_long_to_enumerate_in_one_pass(spark):
    baskets = {0: set(range(14)), 1: set(range(15)), 2: set(range(3, 17))}
    actual = collect_supports(
        frequent_itemsets(make_set_family(spark, build_inverted_index(baskets)), 2)
    )
    assert actual == brute_force_itemsets(baskets, 2)
    assert actual[tuple(range(14))] == 2


@pytest.mark.parametrize("max_size", [1, 2, 3])
def test_mining_respects_max_size(spark, max_size):
    actual = frequent_itemsets(
        make_set_family(spark, build_inverted_index(generate_skewed_baskets(1))),
        5,
        max_size,
    )
    expected = brute_force_itemsets(generate_skewed_baskets(1), 5).items()
    assert collect_supports(actual) == {
        items: n for items, n in expected if len(items) <= max_size
    }


@pytest.mark.parametrize("min_support", [1, 2, 3, 4, 9])
def test_frequent_pairs_match_brute_force_across_head_tail_splits(
    strained, min_support
):
    baskets_by_item = generate_clustered_sets(min_support)
    expected = {
        (a, b): (support, len(baskets_by_item[a]), len(baskets_by_item[b]))
        for a, b in combinations(sorted(baskets_by_item), 2)
        if (support := len(baskets_by_item[a] & baskets_by_item[b])) >= min_support
    }
    rows = frequent_pairs(
        make_set_family(strained, baskets_by_item), min_support
    ).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_min_support_is_inclusive(spark):
    baskets_by_item = {
        1: set(range(7)),
        2: set(range(7)),
        3: set(range(6)),
        4: set(range(7, 100)),
    }
    actual = collect_supports(
        frequent_itemsets(make_set_family(spark, baskets_by_item), 7)
    )
    assert actual == {(1,): 7, (2,): 7, (1, 2): 7, (4,): 93}
    with pytest.raises(ValueError):
        frequent_itemsets(make_set_family(spark, baskets_by_item), 0)


@pytest.mark.parametrize("n_chunks", [1, 2, 7])
def test_partitioned_itemsets_match_brute_force(spark, n_chunks):
    actual = apriori.partitioned_itemsets(
        make_set_family(spark, build_inverted_index(generate_skewed_baskets(2))),
        15,
        n_chunks,
    )
    assert collect_supports(actual) == brute_force_itemsets(
        generate_skewed_baskets(2), 15
    )


def test_partitioned_itemsets_with_more_chunks_than_baskets(spark):
    baskets = {0: {1, 2}, 1: {1, 2, 3}}
    actual = apriori.partitioned_itemsets(
        make_set_family(spark, build_inverted_index(baskets)), 2, 5
    )
    assert collect_supports(actual) == brute_force_itemsets(baskets, 2)


def test_next_level_generates_size_four_candidates_from_triples(spark):
    baskets = generate_skewed_baskets(3)
    triples = {
        items: n
        for items, n in brute_force_itemsets(baskets, 5).items()
        if len(items) == 3
    }
    level = table(spark, "items array<bigint>, support bigint", triples.items())
    candidate_supports = collect_supports(
        apriori.generate_next_level(
            make_set_family(spark, build_inverted_index(baskets)), level
        )
    )
    assert candidate_supports == {
        items: sum(basket.issuperset(items) for basket in baskets.values())
        for items in combinations(sorted(build_inverted_index(baskets)), 4)
        if all(triple in triples for triple in combinations(items, 3))
    }
    assert min(candidate_supports.values()) < 5 <= max(candidate_supports.values())


def test_published_itemsets_are_partitioned_by_category(spark, tmp_path):
    rows = [
        (user, item, category)
        for user in "ab"
        for item in "xy"
        for category in ("c1", "c2")
    ]
    interactions = table(
        spark, "user_id string, item_id string, category string", rows[:-1]
    )
    publish_itemsets_by_category(interactions, 2, str(tmp_path / "out"))
    for category, labels in {
        "c1": {"('x')", "('y')", "('x', 'y')"},
        "c2": {"('x')"},
    }.items():
        partition_df = spark.read.parquet(f"{tmp_path}/out/category={category}")
        assert {row.itemset for row in partition_df.collect()} == labels


def test_sampled_mining_is_exact_on_unbiased_half_sample(spark, data_dir):
    users_by_item = group_users_by_item(
        filter(all, read_non_null_rows(data_dir, "interactions", "user_id", "item_id"))
    )
    baskets = build_inverted_index(users_by_item)
    repartitioned_df = load_table(spark, data_dir, "interactions").repartition(5)
    sampled_df = sample_baskets(repartitioned_df, "user_id", 0.5)
    sampled_users = {row.user_id for row in sampled_df.collect()} & set(baskets)
    assert 0.45 < len(sampled_users) / len(baskets) < 0.55

    expected = brute_force_itemsets({user: baskets[user] for user in sampled_users}, 25)
    actual = dict(sampled_frequent_sets(spark, data_dir).drop("set_size").collect())
    assert actual == {
        "('" + "', '".join(items) + "')": 2 * n for items, n in expected.items()
    }
    for items, n in expected.items():
        true_support = len(set.intersection(*(users_by_item[item] for item in items)))
        assert abs(2 * n - true_support) <= 5 * math.sqrt(true_support)
