"""Test queries against expected values computed by hand or by brute force, independently of their SQL."""

import math
from collections import Counter
from itertools import combinations

import pytest

from starlode.operators import baskets
from starlode.plans import (
    ingest,
    itemsets,
    neighborhood,
    ratings,
    reviews,
    similarity,
    updates,
)
from tests.awkward_tables import write_warehouse
from tests.helpers import (
    RATING_SCHEMA,
    sort_rows,
    build_inverted_index,
    collect_sorted,
    table,
)

# Number of users who bought exactly these items; the last two baskets are in the late-arriving file.
BASKET_COUNTS = {"abc": 50, "ab": 30, "a": 25, "cd": 45, "d": 8, "acd": 6, "e": 50}
ITEMS_BY_USER = {
    f"{items}{n}": set(items)
    for items, count in BASKET_COUNTS.items()
    for n in range(count)
}
LATE_USERS = {user for user in ITEMS_BY_USER if user.startswith(("acd", "e"))}

RATINGS_BY_USER = {
    1: {10: 5, 20: 4, 30: 1, 40: 2},
    2: {10: 4, 20: 5, 30: 2, 40: 1, 50: 5},
    3: {10: 1, 20: 2, 30: 5, 40: 4, 50: 1},
    4: {10: 5, 20: 3, 30: 2, 50: 4},
    5: {10: 2, 20: 4, 40: 5, 50: 3},
    6: {10: 1, 60: 2},
}
RATING_MATRIX = {
    (user, item): rating
    for user, user_ratings in RATINGS_BY_USER.items()
    for item, rating in user_ratings.items()
}
USERS_BY_ITEM = build_inverted_index(RATINGS_BY_USER)
HOLDOUT = [
    (1, 50, 5),
    (1, 50, 4),
    (4, 40, 1),
    (5, 30, 2),
    (9, 10, 3),
    (2, 99, 3),
    (9, 99, 1),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rating_rows = [
        (1, 10, 1),
        *((*key, rating) for key, rating in RATING_MATRIX.items()),
    ]
    # The second line is intentionally malformed.
    json_lines = [
        '{"asin": "x", "overall": 5}',
        '{"asin": ',
        '{"asin": 7, "overall": 4.5, "tags": []}',
    ]
    tables = {
        "interactions": [
            (user, item, 5, updates.NEW_CATEGORY if user in LATE_USERS else "books")
            for user, items in ITEMS_BY_USER.items()
            for item in items
        ],
        "watch_sets": [(1, ["d", "a", None, "a"]), (2, ["b", "d"]), (3, [])],
        "ratings": [(line_number, *row) for line_number, row in enumerate(rating_rows)],
        "holdout": HOLDOUT,
        "listed_pairs": [
            (30, 10, 0.0),
            (10, 30, 0.0),
            (20, 60, 0.0),
            (10, 99, 0.0),
            (10, 10, 0.0),
        ],
        "reviews": [
            (asin, "u", 5.0)
            for asin in [*"once once twice blank unlisted".split(), None]
        ],
        "product_meta": [("once", "A"), ("twice", "A"), ("twice", "B"), ("blank", "")],
        "json_lines": [
            ("f", line_number, "reviews", line)
            for line_number, line in enumerate(json_lines, start=1)
        ],
    }
    warehouse_dir = write_warehouse(tmp_path_factory.mktemp("worked"), tables)
    return lambda query: collect_sorted(query(spark, warehouse_dir))


def supports(users):
    itemset_groups = (
        combinations(sorted(ITEMS_BY_USER[user]), size)
        for user in users
        for size in (1, 2, 3)
    )
    return Counter(items for group in itemset_groups for items in group)


def label(items):
    return "('" + "', '".join(items) + "')"


SUPPORT = supports(ITEMS_BY_USER)
FREQUENT_ITEMSETS = {items: count for items, count in SUPPORT.items() if count >= 50}
RULES = {
    (rest, item): (count, count / SUPPORT[rest])
    for items, count in FREQUENT_ITEMSETS.items()
    for item in items
    if (rest := tuple(other for other in items if other != item))
    and 2 * count >= SUPPORT[rest]
}


def same(actual, expected):
    expected = sort_rows(expected)
    return len(actual) == len(expected) and all(
        actual_row == pytest.approx(expected_row)
        for actual_row, expected_row in zip(actual, expected)
    )


def mean(values):
    return int(sum(values) / len(values)) if values else 0


def top_k_neighbors(matrix, target_row, target_col, k, allowed=None):
    """Return the top k ``(weight, neighbor)`` pairs by Pearson correlation of centered ratings, using truncated means."""
    weights = []
    for neighbor in (
        row
        for row, col in matrix
        if col == target_col and row != target_row and row in (allowed or [row])
    ):
        co_rated = [
            col
            for row, col in matrix
            if row == target_row and (neighbor, col) in matrix
        ]
        x, y = (
            [matrix[row, col] for col in co_rated] for row in (target_row, neighbor)
        )
        x, y = ([value - mean(vector) for value in vector] for vector in (x, y))
        if dot := sum(a * b for a, b in zip(x, y)):
            weights.append((dot / math.hypot(*x) / math.hypot(*y), neighbor))
    return sorted(weights, key=lambda pair: (-round(pair[0], 9), pair[1]))[:k]


def weighted_mean(weighted_values):
    return sum(weight * value for weight, value in weighted_values) / sum(
        abs(weight) for weight, _ in weighted_values
    )


def reference_item_based_prediction(train_ratings, user, item, k=3, allowed=None):
    centered = {(i, u): rating - 3 for (u, i), rating in train_ratings.items()}
    weighted_ratings = [
        (w, centered[neighbor, user])
        for w, neighbor in top_k_neighbors(centered, item, user, k, allowed)
    ]
    user_mean = mean([value for (_, u), value in centered.items() if u == user])
    return 3 + (weighted_mean(weighted_ratings) if weighted_ratings else user_mean)


def reference_user_based_prediction(train_ratings, user, item):
    centered = {key: rating - 3 for key, rating in train_ratings.items()}

    def user_mean(user_id, masked_item=None):
        return mean(
            [
                value * (i != masked_item)
                for (u, i), value in centered.items()
                if u == user_id
            ]
        )

    weighted_deviations = [
        (w, centered[v, item] - user_mean(v, item))
        for w, v in top_k_neighbors(centered, user, item, 3)
    ]
    return (
        3
        + user_mean(user)
        + (weighted_mean(weighted_deviations) if weighted_deviations else 0)
    )


def rmse(errors):
    return math.hypot(*errors) / math.sqrt(len(errors))


def test_closed_frequent_itemsets(run):
    assert run(itemsets.closed_frequent_sets) == sort_rows(
        [
            ("('a')", 1, 111, False),
            ("('c')", 1, 101, False),
            ("('d')", 1, 59, False),
            ("('e')", 1, 50, True),
            ("('a', 'b')", 2, 80, False),
            ("('a', 'c')", 2, 56, False),
            ("('c', 'd')", 2, 51, True),
            ("('a', 'b', 'c')", 3, 50, True),
        ]
    )


def test_association_rules(run):
    expected = [
        (
            label(antecedent),
            item,
            count,
            confidence,
            confidence * len(ITEMS_BY_USER) / SUPPORT[(item,)],
        )
        for (antecedent, item), (count, confidence) in RULES.items()
    ]
    assert same(run(itemsets.association_rules), expected)


def test_basket_recommendations(run):
    expected = []
    for user, basket in ITEMS_BY_USER.items():
        scores = Counter()
        for (antecedent, item), (_, confidence) in RULES.items():
            if basket >= set(antecedent) and item not in basket:
                scores[item] = max(scores[item], confidence)
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:3]
        expected += [
            (user, item, rank, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    assert same(run(itemsets.basket_recommendations), expected)


def test_watch_set_matches(run):
    assert run(itemsets.watch_set_matches) == [(1, f"acd{n}", 1) for n in range(6)]


def test_refresh_frequent_itemsets(run):
    previous_support = supports(ITEMS_BY_USER.keys() - LATE_USERS)
    change_types = {
        "a": "grown",
        "c": "grown",
        "d": "grown",
        "ac": "grown",
        "cd": "added",
        "e": "added",
    }
    assert run(updates.refresh_frequent_sets) == sort_rows(
        (
            1,
            label(items),
            len(items),
            previous_support[items],
            count,
            change_types.get("".join(items), "unchanged"),
        )
        for items, count in FREQUENT_ITEMSETS.items()
    )


def test_item_based_recommendations(run):
    centered = {(i, u): rating - 3 for (u, i), rating in RATING_MATRIX.items()}
    expected = []
    for user, user_ratings in RATINGS_BY_USER.items():
        scores = {}
        for item in USERS_BY_ITEM.keys() - user_ratings.keys():
            raters = USERS_BY_ITEM[item]
            similar_items = [
                j
                for j in user_ratings
                if 2 * len(raters & USERS_BY_ITEM[j]) >= len(raters | USERS_BY_ITEM[j])
            ]
            if similar_items and top_k_neighbors(
                centered, item, user, 3, similar_items
            ):
                scores[item] = round(
                    reference_item_based_prediction(
                        RATING_MATRIX, user, item, allowed=similar_items
                    ),
                    6,
                )
        ranked_items = sorted(scores, key=lambda item: (-scores[item], item))
        expected += [
            (user, item, rank, scores[item])
            for rank, item in enumerate(ranked_items, start=1)
        ]
    assert same(run(neighborhood.recommend_items_item_cf), expected)


def test_neighbor_count_sweep(run):
    actual = run(neighborhood.neighbor_count_sweep)
    assert len(actual) > 2
    for k, n_scored, actual_rmse, *_ in actual:
        assert n_scored == len(HOLDOUT)
        assert actual_rmse == pytest.approx(
            rmse(
                [
                    reference_item_based_prediction(RATING_MATRIX, u, i, k) - r
                    for u, i, r in HOLDOUT
                ]
            )
        )


def test_listed_pair_similarities(run):
    expected = [
        (10, 30, 4, 6, 4 / 6, 4 / math.sqrt(24), True),
        (10, 99, 0, 6, 0.0, 0.0, False),
        (20, 60, 0, 6, 0.0, 0.0, False),
    ]
    assert same(run(similarity.verify_listed_pairs), expected)


def test_holdout_coverage_audit(run):
    assert run(ratings.holdout_coverage_audit) == [
        ("both_known", 4, 3, 0, 1),
        ("both_unknown", 1, 1, 0, 0),
        ("unknown_item", 1, 1, 0, 0),
        ("unknown_user", 1, 1, 0, 0),
    ]


def test_rating_matrix_summary(run):
    assert run(ratings.rating_matrix_summary) == [(25, 6, 6, 24, 24 / 36, 5, 6)]


def test_rating_profiles_and_item_vectors(run):
    profiles = {row[:2]: row[2:] for row in run(ratings.rating_profiles)}
    assert len(profiles) == 12
    assert profiles["user", 1] == ([(10, 5), (20, 4), (30, 1), (40, 2)], 4)
    assert profiles["item", 50] == ([(2, 5), (3, 1), (4, 4), (5, 3)], 4)
    assert run(ratings.item_vectors) == [
        (
            item,
            item_index,
            6,
            [user - 1 for user in sorted(raters)],
            math.sqrt(len(raters)),
        )
        for item_index, (item, raters) in enumerate(sorted(USERS_BY_ITEM.items()))
    ]


def test_concatenated_pages_match_unpaginated_results(spark, run):
    def concat_pages(pages_df):
        values_by_key = {}
        for *key, page, values in sorted(pages_df.collect()):
            assert (
                len(values) <= 2
                and len(values_by_key.setdefault(tuple(key), [])) == 2 * page
            )
            values_by_key[tuple(key)] += values
        return values_by_key

    ratings_df = table(
        spark, RATING_SCHEMA, [(*key, rating) for key, rating in RATING_MATRIX.items()]
    )
    profiles = run(ratings.rating_profiles)
    vectors = run(ratings.item_vectors)
    assert concat_pages(baskets.build_profile_pages(ratings_df, 2)) == {
        row[:2]: row[2] for row in profiles
    }
    assert concat_pages(baskets.item_vector_pages(ratings_df, 2)) == {
        row[:3]: row[3] for row in vectors
    }


def test_brand_join_audit(run):
    assert run(reviews.brand_join_audit) == [
        ("no_metadata", 1, 1, 0),
        ("no_usable_brand", 1, 1, 0),
        ("null_asin", 1, 0, 0),
        ("one_brand_row", 2, 1, 2),
        ("several_brand_rows", 1, 1, 2),
    ]


def test_json_schema_inference(run):
    assert run(ingest.infer_json_schema) == [
        ("reviews", "asin", "integer", 1, "string"),
        ("reviews", "asin", "string", 1, "string"),
        ("reviews", "overall", "double", 1, "double"),
        ("reviews", "overall", "integer", 1, "double"),
        ("reviews", "tags", "array", 1, "array"),
    ]
