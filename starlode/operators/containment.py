"""Set containment joins and support counting for itemsets against baskets.

Itemsets are read from the ``items`` column of any DataFrame, as sorted arrays without duplicates
or nulls. They are deduplicated first, and each is checked only against the baskets that contain
its rarest item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from starlode.operators.sets import Occurrences
from starlode.operators.sizing import spread
from starlode.operators.skew import skew_join
from starlode.scratch import materialize
from starlode.session import run_concurrently


def as_itemset(ids_expr: str) -> Column:
    """Normalise an array of ids into an ``items`` column. A null array becomes the empty set."""
    return expr(
        f"sort_array(array_distinct(array_compact(coalesce({ids_expr}, array())))) AS items"
    )


def with_support(occurrences: Occurrences, itemsets: DataFrame) -> DataFrame:
    """Add ``support``, the number of baskets containing the itemset (all, for the empty set)."""
    distinct_sets = _distinct_sets(occurrences, itemsets)
    singletons = distinct_sets.where("size(items) = 1").selectExpr(
        "set_key", "get(items, 0) AS owner"
    )
    supports = (
        _find_containing_baskets(
            occurrences,
            _build_search_keys(occurrences, distinct_sets.where("size(items) > 1")),
        )
        .groupBy("set_key")
        .agg(count("*").alias("size"))
        .unionByName(
            singletons.join(occurrences.owners.table, "owner").select("set_key", "size")
        )
    )
    support_by_itemset = distinct_sets.join(supports, "set_key", "left").selectExpr(
        "items",
        f"if(size(items) = 0, {occurrences.members.n_keys}L, coalesce(size, 0)) AS support",
    )
    return skew_join(itemsets, materialize(support_by_itemset), "items")


def join_containing_baskets(occurrences: Occurrences, itemsets: DataFrame) -> DataFrame:
    """Join each non-empty itemset to every basket that contains it, adding the basket as ``member``."""
    distinct_sets = _distinct_sets(occurrences, itemsets)
    search_keys = materialize(_build_search_keys(occurrences, distinct_sets))
    keyed_sets = distinct_sets.join(search_keys.select("set_key", "owner"), "set_key")
    # An itemset matches no more baskets than its rarest item, so reuse that item's skew-join slices.
    matches = occurrences.owners.join(
        _find_containing_baskets(occurrences, search_keys),
        materialize(skew_join(itemsets, keyed_sets, "items")),
        also_on=["set_key"],
    )
    return matches.drop("set_key", "owner")


def _distinct_sets(occurrences: Occurrences, itemsets: DataFrame) -> DataFrame:
    keyed = itemsets.select("items").distinct().sortWithinPartitions("items")
    keyed = keyed.withColumn("set_key", monotonically_increasing_id())
    return run_concurrently(
        itemsets.sparkSession, lambda: materialize(keyed), occurrences.both_axes
    )[0]


def _build_search_keys(occurrences: Occurrences, distinct_sets: DataFrame) -> DataFrame:
    """Return ``set_key, owner, others``: each itemset's rarest item and its remaining items.

    For a singleton, ``others`` holds the item itself.
    """
    exploded = distinct_sets.selectExpr(
        "set_key", "size(items) AS n_items", "explode(items) AS owner"
    )
    return (
        occurrences.owners.attach(exploded, "size")
        .groupBy("set_key", "n_items")
        .agg(expr("sort_array(collect_list(struct(size, owner))).owner AS known"))
        .where("size(known) = n_items")
        .selectExpr(
            "set_key",
            "known[0] AS owner",
            "slice(known, least(2, n_items), n_items) AS others",
        )
    )


def _find_containing_baskets(
    occurrences: Occurrences, search_keys: DataFrame
) -> DataFrame:
    """Return ``set_key, owner, member``: each itemset, its rarest item and each containing basket."""
    cells = occurrences.cells
    return (
        occurrences.owners.join(cells, spread(search_keys, "set_key"))
        .selectExpr("*", "size(others) AS n_others", "explode(others) AS other")
        .join(
            cells.withColumnRenamed("owner", "other"), ["other", "member"], "left_semi"
        )
        .groupBy("set_key", "owner", "member", "n_others")
        .count()
        .where("count = n_others")
        .select("set_key", "owner", "member")
    )
