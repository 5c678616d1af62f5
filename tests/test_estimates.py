"""Test that sketch-based aggregates stay within their error bounds."""

from collections import Counter

import pytest

from starlode.operators.aggregates import estimate_brand_reach
from starlode.operators.heavy_hitters import heavy_hitters
from starlode.plans.reviews import approx_brand_reach, approx_top_products
from starlode.plans.reviews_sql import USABLE_LISTINGS
from tests.helpers import collect_sorted, read_non_null_rows, table
from tests.sql_check import run_sql


def assert_heavy_hitters(estimates, counts, min_share):
    total = sum(counts.values())
    assert {value for value, n in counts.items() if n >= min_share * total} <= set(
        estimates
    )
    assert all(counts[value] >= min_share / 2 * total for value in estimates)
    assert all(
        abs(n - counts[value]) <= min_share / 4 * total
        for value, n in estimates.items()
    )


def test_approx_top_products_within_error_bounds(spark, data_dir):
    counts = Counter(
        asin for (asin,) in read_non_null_rows(data_dir, "reviews", "asin")
    )
    assert_heavy_hitters(
        dict(approx_top_products(spark, data_dir).collect()), counts, 0.002
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 499 < 9 THEN id % 499
                    WHEN id < 500 THEN -2 ELSE id END"""
    df = spark.range(150_000, numPartitions=3).selectExpr(
        f"string({value_expr}) AS value"
    )
    df = df.union(table(spark, "value string", [(None,)] * 900 + [("",)] * 400))
    counts = dict(df.dropna().groupBy("value").count().collect())
    assert_heavy_hitters(dict(heavy_hitters(df, "value").collect()), counts, 0.002)


def test_approx_brand_reach_within_error_bounds(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT brand, count(DISTINCT reviewer_id) AS authors, count(DISTINCT asin) AS products
            FROM reviews JOIN {USABLE_LISTINGS} USING (asin) GROUP BY brand""",
        data_dir,
    )
    estimates = {
        row.brand: row[1:] for row in approx_brand_reach(spark, data_dir).collect()
    }
    assert estimates == {
        row["brand"]: (pytest.approx(row["authors"], rel=0.03, abs=1), row["products"])
        for row in exact_counts.to_pylist()
    }


def test_brand_reach_counts_empty_reviewer_ids_and_ignores_nulls(spark):
    review_rows = [("a", ""), ("a", ""), ("a", None), ("b", None), (None, "x")]
    reviews = table(spark, "asin string, reviewer_id string", review_rows)
    listings = [("a", "A"), ("a", "A"), ("b", "B"), (None, "C")]
    metadata = table(spark, "asin string, brand string", listings)
    assert collect_sorted(estimate_brand_reach(reviews, metadata)) == [
        ("A", 1, 1),
        ("B", 0, 1),
    ]
