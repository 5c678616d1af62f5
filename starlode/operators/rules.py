"""Derive closed itemsets, association rules and recommendations from frequent itemsets.

``itemsets`` must be a materialized ``items, support`` table that is downward closed: every subset
of an itemset is also present.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from starlode.operators.containment import join_containing_baskets
from starlode.operators.ranking import top_per_key
from starlode.operators.sets import Occurrences
from starlode.operators.skew import skew_join


def explode_leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per ``item``, with the remaining items as ``subset``."""
    exploded = itemsets.selectExpr("*", "explode(items) AS item")
    return exploded.selectExpr("*", "array_remove(items, item) AS subset")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``items, support, is_maximal`` for itemsets with no superset of equal support."""
    max_superset_support = (
        explode_leave_one_out(itemsets.where("size(items) > 1"))
        .groupBy(col("subset").alias("items"))
        .agg(F.max("support").alias("best"))
    )
    return (
        itemsets.join(max_superset_support, "items", "left")
        .where("best IS NULL OR best < support")
        .selectExpr("items", "support", "best IS NULL AS is_maximal")
    )


def derive_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate single-consequent association rules that meet ``min_confidence``.

    Columns: ``items, consequent, support, confidence, lift``, where ``items`` is the antecedent.
    """
    antecedents = itemsets.selectExpr("items AS subset", "support AS subset_support")
    consequents = itemsets.where("size(items) = 1").selectExpr(
        "get(items, 0) AS item", "support AS item_support"
    )
    candidate_rules = explode_leave_one_out(itemsets.where("size(items) > 1"))
    confident_rules = (
        skew_join(candidate_rules, antecedents, "subset")
        .withColumn("confidence", expr("support / subset_support"))
        .where(col("confidence") >= min_confidence)
    )
    return skew_join(confident_rules, consequents, "item").selectExpr(
        "subset AS items",
        "item AS consequent",
        "support",
        "confidence",
        f"confidence / (item_support / {max(1, n_baskets)}) AS lift",
    )


def apply_rules(occurrences: Occurrences, rules: DataFrame, k: int) -> DataFrame:
    """Recommend the top ``k`` items not already in each basket.

    Columns: ``member, item, rec_rank, score``. An item's score is the highest confidence among its
    rules whose antecedent the basket contains. ``rules`` must be materialized.
    """
    scores = (
        join_containing_baskets(
            occurrences, rules.select("items", "consequent", "confidence")
        )
        .groupBy(col("consequent").alias("owner"), "member")
        .agg(F.max("confidence").alias("score"))
        .join(occurrences.cells, ["owner", "member"], "left_anti")
    )
    top_items = top_per_key(
        scores, ["member"], [desc("score"), "owner"], k, rank="rec_rank"
    )
    return top_items.selectExpr("member", "owner AS item", "rec_rank", "score")
