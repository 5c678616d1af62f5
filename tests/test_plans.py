"""Tests for physical plan properties that are not visible in query results."""

import inspect

import pytest

from starlode.plans import itemsets, ratings, reviews
from starlode.scratch import materialize
from tests.plan_audit import run_with_plan_audit, get_physical_plan


def test_plan_audit_checks_materialized_steps(spark):
    with pytest.raises(AssertionError, match="cross join"):
        run_with_plan_audit(
            lambda: materialize(spark.range(2).toDF("other").crossJoin(spark.range(2)))
        )


@pytest.mark.parametrize(
    "query, columns",
    [
        (reviews.brand_join_audit, "asin:string"),
        (reviews.approx_brand_reach, "asin:string,reviewer_id:string"),
        (itemsets.user_baskets, "user_id:string,item_id:string"),
        (ratings.rating_matrix_summary, "user_id:bigint,item_id:bigint"),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(query(spark, data_dir))
