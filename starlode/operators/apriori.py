"""Itemset mining by candidate generation: level-wise A-Priori and two-pass partitioning (SON).

Both generate candidates and then count their support exactly, so they also expose the infrequent
candidates that :mod:`starlode.operators.itemsets` never generates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sort_array

from starlode.operators.containment import with_support
from starlode.operators.itemsets import frequent_itemsets_by_group
from starlode.operators.ranking import number_rows
from starlode.operators.rules import explode_leave_one_out
from starlode.operators.sets import Occurrences
from starlode.operators.skew import skew_join
from starlode.scratch import materialize


def generate_next_level(occurrences: Occurrences, level: DataFrame) -> DataFrame:
    """Generate (k+1)-item candidates from frequent k-itemsets, k >= 2 (Agrawal and Srikant, 1994).

    ``level`` has ``items, support``, and all arrays must use the same item order; rarest first is
    cheapest. Returns ``items, support, min_subset_support``, with the item order preserved, for
    every candidate whose k-item subsets are all in ``level``.
    """
    level = materialize(level.select("items", "support"))
    by_suffix = level.selectExpr(
        "items AS start", "slice(items, 2, size(items)) AS overlap"
    )
    by_prefix = level.selectExpr(
        "slice(items, 1, size(items) - 1) AS overlap",
        "element_at(items, -1) AS last_item",
    )
    joined = skew_join(by_suffix, by_prefix, "overlap")
    candidates = (
        explode_leave_one_out(
            joined.selectExpr("array_append(start, last_item) AS items")
        )
        .join(level.withColumnRenamed("items", "subset"), "subset")
        .groupBy(col("items").alias("ordered"))
        .agg(
            count("*").alias("n_subsets"), F.min("support").alias("min_subset_support")
        )
        .where("n_subsets = size(ordered)")
        .withColumn("items", sort_array("ordered"))
    )
    counted = with_support(occurrences, materialize(candidates))
    return counted.selectExpr("ordered AS items", "support", "min_subset_support")


def partitioned_candidates(
    occurrences: Occurrences,
    min_support: int,
    n_chunks: int,
    max_size: int | None = None,
) -> DataFrame:
    """Return ``items, n_chunks, support`` for the itemsets frequent in at least one chunk.

    Baskets are assigned to chunks round-robin in id order, and ``min_support`` is scaled to each
    chunk's size. Every globally frequent itemset is frequent in some chunk (Savasere, Omiecinski
    and Navathe, 1995). Chunks are logical partitions: each is mined by the whole cluster.
    """
    if min_support < 1 or n_chunks < 1:
        raise ValueError("min_support and n_chunks must be at least 1")
    _, basket_stats = occurrences.both_axes()
    total_baskets = max(1, basket_stats.n_keys)
    assignments = number_rows(
        basket_stats.table.select("member"), ["member"], "position"
    ).selectExpr("member", f"int(position % {n_chunks}) AS chunk")
    min_chunk_size = max(1, total_baskets // n_chunks)
    min_local_support = -(-min_support * min_chunk_size // total_baskets)
    chunked = basket_stats.join(occurrences.cells, assignments)
    local_itemsets = frequent_itemsets_by_group(
        chunked, "chunk", "member", "owner", min_local_support, max_size
    )
    candidates = (
        local_itemsets.where(
            f"support * {total_baskets}BD >= n_baskets * {min_support}BD"
        )
        .groupBy("items")
        .agg(count("*").cast("int").alias("n_chunks"))
    )
    return with_support(occurrences, materialize(candidates))


def partitioned_itemsets(
    occurrences: Occurrences,
    min_support: int,
    n_chunks: int,
    max_size: int | None = None,
) -> DataFrame:
    """Return ``items, support`` for all frequent itemsets, using the two-pass SON algorithm."""
    candidates = partitioned_candidates(occurrences, min_support, n_chunks, max_size)
    return candidates.where(f"support >= {min_support}").select("items", "support")
