"""Compare queries with their reference SQL, where defined, on typical, edge-case and empty data."""

from importlib import import_module

import pytest

from tests.plan_audit import run_with_plan_audit
from tests.sql_check import assert_same_table, run_sql

AREAS = [
    "reviews",
    "ingest",
    "ratings",
    "itemsets",
    "similarity",
    "neighborhood",
    "updates",
]


def discover_queries_with_sql():
    for area in AREAS:
        query_module = import_module(f"starlode.plans.{area}")
        for name, sql in vars(import_module(f"starlode.plans.{area}_sql")).items():
            query = getattr(query_module, name.lower(), None)
            is_public_constant = name.isupper() and not name.startswith("_")
            if (
                is_public_constant
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield name.lower(), (query, sql)


QUERIES_WITH_SQL = dict(discover_queries_with_sql())


@pytest.fixture(scope="module")
def warehouses(spark, strained, data_dir, awkward_dir, empty_dir):
    return {
        "ordinary": (spark, data_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.mark.parametrize("warehouse", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, warehouse, warehouses, ahead):
    def run_query(name, warehouse):
        query = QUERIES_WITH_SQL[name][0]
        inputs = warehouses[warehouse]
        return (
            run_with_plan_audit(query, *inputs)
            if warehouse == "awkward"
            else query(*inputs)
        ).toArrow()

    result = ahead(run_query)
    (_, sql), (_, warehouse_dir) = QUERIES_WITH_SQL[name], warehouses[warehouse]
    assert_same_table(result, run_sql(sql, warehouse_dir))
