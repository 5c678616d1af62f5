"""Frequent item pair mining with prefix filtering.

A frequent pair shares so many baskets that some of them must be among both items' smaller baskets,
their *heads* (prefixes). Candidate pairs are generated from the heads only. Each item's largest
baskets, its *tail*, are only probed for those candidates, which avoids a quadratic self-join on
very large baskets such as those of bulk accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starlode.operators.sets import (
    Occurrences,
    prefix_min_remaining,
    min_prefix_matches,
)
from starlode.operators.skew import skew_join, tiled_self_join
from starlode.scratch import materialize

_PAIR_COLUMNS = ["owner_a", "owner_b"]


class PairSearch:
    """Finds candidate pairs that may reach ``min_support``, with the rarer item as ``owner_a``."""

    def __init__(self, occurrences: Occurrences, min_support: int):
        if min_support < 1:
            raise ValueError(f"min_support must be at least 1, got {min_support}")
        self._min_support = min_support
        self._occurrences = occurrences
        self._cells = materialize(
            occurrences.ranked_cells("size", min_size=min_support)
            .drop("popularity")
            .withColumn(
                "in_head", col("remaining") >= prefix_min_remaining(lit(min_support))
            )
            .drop("remaining")
        )
        self._heads = self._cells.where("in_head").drop("in_head")
        pair_counts = (
            self._pair_up(self._heads)
            .groupBy(*_PAIR_COLUMNS, "size_a", "size_b")
            .count()
        )
        self._candidates = materialize(
            pair_counts.where(col("count") >= min_prefix_matches(lit(min_support)))
        )

    def frequent_pairs(self) -> DataFrame:
        """Return ``owner_a, owner_b, size_a, size_b, support`` for pairs with enough support."""
        tail_matches = self._in_tails().drop("member").withColumn("count", lit(1))
        by_pair = self._candidates.unionByName(tail_matches).groupBy(
            *_PAIR_COLUMNS, "size_a", "size_b"
        )
        supports = by_pair.agg(F.sum("count").alias("support"))
        return supports.where(f"support >= {self._min_support}")

    def occurrences(self) -> DataFrame:
        """Return ``owner_a, owner_b, member`` for every basket that contains a candidate pair."""
        candidate_items = self._candidates.selectExpr(
            "explode(array(owner_a, owner_b)) AS owner"
        ).distinct()
        heads = self._occurrences.owners.join(self._heads, candidate_items, "left_semi")
        head_matches = self._occurrences.owners.keyed("owner_a").join(
            self._pair_up(heads),
            self._candidates.select(*_PAIR_COLUMNS),
            "left_semi",
            also_on=["owner_b"],
        )
        return head_matches.unionByName(self._in_tails()).select(
            *_PAIR_COLUMNS, "member"
        )

    def _pair_up(self, heads: DataFrame) -> DataFrame:
        matches = tiled_self_join(
            heads, "member", largest=self._occurrences.members.largest
        )
        return matches.where(
            "size_a < size_b OR (size_a = size_b AND owner_a < owner_b)"
        )

    def _in_tails(self) -> DataFrame:
        """Return each candidate pair's shared baskets in either item's tail, deduplicated."""
        probes = self._candidates.selectExpr(
            "*", "stack(2, owner_a, owner_b, owner_b, owner_a) AS (owner, partner)"
        )
        tails = self._cells.where("NOT in_head").select("owner", "member")
        partner_cells = self._cells.selectExpr("owner AS partner", "member", "in_head")
        # Join keys are skewed: a popular item is probed in the same large basket once per pair.
        tail_probes = skew_join(probes, tails, "owner")
        shared_baskets = skew_join(tail_probes, partner_cells, ["partner", "member"])
        deduplicated = shared_baskets.where("in_head OR owner = owner_a")
        return deduplicated.select(*_PAIR_COLUMNS, "size_a", "size_b", "member")


def frequent_pairs(occurrences: Occurrences, min_support: int) -> DataFrame:
    """Return ``item_a, item_b, support, support_a, support_b`` with ``item_a < item_b``."""
    return (
        PairSearch(occurrences, min_support)
        .frequent_pairs()
        .selectExpr(
            "least(owner_a, owner_b) AS item_a",
            "greatest(owner_a, owner_b) AS item_b",
            "support",
            "if(owner_a < owner_b, size_a, size_b) AS support_a",
            "if(owner_a < owner_b, size_b, size_a) AS support_b",
        )
    )
