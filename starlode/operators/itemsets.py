"""Frequent itemset mining by distributed pattern growth.

Results have the columns ``items`` (a sorted array) and ``support`` (a basket count).

The method follows FP-growth (Han, Pei and Yin, 2000), with the conditional databases stored as a
table. Each itemset is counted under its rarest item. A row represents ``weight`` baskets that
contain ``prefix`` and, of its candidate extensions, exactly the items in ``rest``. Identical rows
are merged, like shared paths in an FP-tree, and no task needs more than one row at a time. MLlib's
FPGrowth is not used because it collects each basket into one row and all frequent items onto one
machine.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starlode.functions.text import itemset_label
from starlode.operators.frequent_pairs import PairSearch
from starlode.operators.sets import Occurrences
from starlode.operators.sizing import spread
from starlode.operators.skew import skew_join
from starlode.scratch import materialize, materialize_with_metrics, release

# Enumerating all subsets of `rest` finishes the remaining levels in one shuffle. This pays off once
# no row has more than 2 ** _MAX_ENUMERATED_ITEMS subsets and the mean is at most _SUBSETS_PER_ROW.
_MAX_ENUMERATED_ITEMS = 12
_SUBSETS_PER_ROW = 64


def frequent_items(
    df: DataFrame, item_column: str, basket_column: str, min_support: int
) -> DataFrame:
    """Return the item, ``support`` and ``basket_share`` for each frequent single item."""
    basket_items = df.select(item_column, basket_column).dropna().distinct()
    n_baskets = basket_items.agg(count_distinct(basket_column)).scalar()
    supports = basket_items.groupBy(item_column).agg(count("*").alias("support"))
    frequent = supports.where(col("support") >= min_support)
    return frequent.withColumn("basket_share", col("support") / n_baskets)


def frequent_itemsets(
    occurrences: Occurrences, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return all non-empty itemsets that reach ``min_support``, optionally up to ``max_size``."""
    if min_support < 1 or (max_size is not None and max_size < 1):
        raise ValueError("min_support and max_size must be at least 1")
    item_stats, _ = occurrences.both_axes()
    singletons = item_stats.table.where(f"size >= {min_support}")
    itemsets = singletons.selectExpr("array(owner) AS items", "size AS support")
    remaining_levels = (max_size or math.inf) - 1
    if not remaining_levels:
        return itemsets

    projected = (
        PairSearch(occurrences, min_support)
        .occurrences()
        .groupBy("owner_a", "member")
        .agg(sort_array(collect_list("owner_b")).alias("rest"))
        .selectExpr("array(owner_a) AS prefix", "rest", "1L AS weight")
    )
    to_release = []
    while remaining_levels:
        database, metrics = materialize_with_metrics(
            projected.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight")),
            longest="coalesce(max(size(rest)), 0)",
            subsets_per_row="coalesce(avg(pow(2, size(rest))), 0)",
        )
        release(*to_release)
        to_release = [database]
        if (
            metrics["longest"] <= _MAX_ENUMERATED_ITEMS
            and metrics["subsets_per_row"] <= _SUBSETS_PER_ROW
        ):
            itemsets = itemsets.unionByName(
                _count_all_subsets(database, min_support, remaining_levels)
            )
            break
        extensions = materialize(_frequent_extensions(database, min_support))
        itemsets = itemsets.unionByName(
            extensions.select("prefix", inline("extensions")).selectExpr(
                "array_append(prefix, item) AS items", "support"
            )
        )
        projected = _project_database(database, extensions)
        remaining_levels -= 1
    return itemsets.withColumn("items", sort_array("items"))


def frequent_itemsets_by_group(
    df: DataFrame,
    group_column: str,
    basket_column: str,
    item_column: str,
    min_support: int,
    max_size: int | None = None,
) -> DataFrame:
    """Mine each group independently in one run; return the group and ``items, support, n_baskets``.

    Tagging items and baskets with their group isolates the groups without partitioning by them,
    so one large group does not cause data skew.
    """
    occurrences = Occurrences.of(
        df.dropna(subset=[group_column, basket_column, item_column]),
        owner=f"named_struct('tag', {group_column}, 'id', {item_column})",
        member=f"named_struct('tag', {group_column}, 'id', {basket_column})",
    )
    itemsets = frequent_itemsets(occurrences, min_support, max_size).selectExpr(
        f"items[0].tag AS {group_column}", "items.id AS items", "support"
    )
    baskets = occurrences.members.table.groupBy(col("member.tag").alias(group_column))
    return skew_join(
        materialize(itemsets),
        materialize(baskets.agg(count("*").alias("n_baskets"))),
        group_column,
    )


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Replace ``items`` with its string label, ``itemset``, and its length, ``set_size``."""
    index = itemsets.columns.index("items")
    formatted_columns = [
        itemset_label().alias("itemset"),
        size("items").alias("set_size"),
    ]
    return itemsets.select(
        *itemsets.columns[:index], *formatted_columns, *itemsets.columns[index + 1 :]
    )


def sample_baskets(
    df: DataFrame, basket_column: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Return all rows of a deterministic, hash-based sample of ``fraction`` of the baskets."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    basket_hash = shiftrightunsigned(xxhash64(lit(f"sample {seed}"), basket_column), 11)
    return df.where(basket_hash < int(fraction * 2**53))


def _count_all_subsets(
    database: DataFrame, min_support: int, max_subset_size: float
) -> DataFrame:
    return (
        spread(database, "prefix", "rest")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(rest)) - 1)) AS mask")
        .where(f"bit_count(mask) <= {min(max_subset_size, _MAX_ENUMERATED_ITEMS)}")
        .groupBy(
            expr(
                "concat(prefix, filter(rest, (x, i) -> bit_get(mask, i) = 1)) AS items"
            )
        )
        .agg(F.sum("weight").alias("support"))
        .where(f"support >= {min_support}")
    )


def _frequent_extensions(database: DataFrame, min_support: int) -> DataFrame:
    """Return the items that extend each prefix to a frequent itemset, with their supports."""
    return (
        database.selectExpr("prefix", "explode(rest) AS item", "weight")
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("support"))
        .where(f"support >= {min_support}")
        .groupBy("prefix")
        .agg(collect_list(struct("item", "support")).alias("extensions"))
    )


def _project_database(database: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build the next level's rows: one per frequent extension, with the extensions after it."""
    valid_extensions = extensions.where("size(extensions) > 1").selectExpr(
        "prefix", "extensions.item AS ok"
    )
    return (
        skew_join(database.where("size(rest) > 1"), valid_extensions, "prefix")
        .selectExpr("prefix", "weight", "array_intersect(rest, ok) AS rest")
        .selectExpr("*", "posexplode(rest) AS (position, item)")
        .where("position + 1 < size(rest)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(rest, position + 2, size(rest)) AS rest",
            "weight",
        )
    )
