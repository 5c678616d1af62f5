"""Deduplication of owners with identical sets, such as items rated only by the same bulk account.

A group of m duplicates would send O(m^2) pairs through every stage of a search. Instead, one
*leader* represents each group, and its results are propagated to the other owners at the end.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from starlode.operators.pairs import PAIR_COLUMNS
from starlode.operators.sets import SetFamily, Subfamily
from starlode.operators.sizing import spread
from starlode.operators.skew import KeyStats, tiled_self_join
from starlode.scratch import materialize

# Groups up to this size generate at most two pairs per owner.
_SMALL_GROUP_SIZE = 5


class DuplicateSets:
    """Groups of identical sets with at least ``min_size`` members, keyed by size and a 128-bit hash."""

    def __init__(self, family: SetFamily, min_size: int = 1):
        self._family = family
        self._owners = family.owners.table.where(f"size >= {min_size}")
        self._groups = KeyStats.of(self._owners, "fingerprint", leader="min(owner)")

    @cached_property
    def are_many(self) -> bool:
        """Whether generating or verifying pairs of duplicates would dominate the total cost."""
        n_pairs_expr = "double(n_copies) * (n_copies - 1) / 2"
        owner_stats = self._family.owners
        if self._groups.largest <= _SMALL_GROUP_SIZE:
            return False
        condition = f"sum({n_pairs_expr}) > {2 * owner_stats.n_keys} OR sum({n_pairs_expr} * size) > {4 * owner_stats.n_rows}"
        return bool(self.groups.selectExpr(condition).first()[0])

    @property
    def groups(self) -> DataFrame:
        """``leader, size, n_copies`` for each distinct set; ``n_copies`` includes the leader."""
        return self._groups.table.selectExpr(
            "leader", "fingerprint.size", "size AS n_copies"
        )

    @cached_property
    def leaders(self) -> SetFamily:
        """The deduplicated family, with one leader per distinct set."""
        return Subfamily(self._family, self._groups.table.selectExpr("leader AS owner"))

    def hand_down(self, leader_df: DataFrame) -> DataFrame:
        """Replicate each ``leader``'s row for every ``owner`` in its group."""
        keyed = self._groups.table.select("fingerprint", "leader").join(
            leader_df, "leader"
        )
        owners = self._owners.select("owner", "fingerprint")
        return self._groups.join(owners, keyed).drop("fingerprint")

    @property
    def own_pairs(self) -> DataFrame:
        """``id_a, id_b, size``: a self-pair per leader with duplicates, representing in-group pairs."""
        duplicate_groups = self.groups.where("n_copies > 1")
        return duplicate_groups.selectExpr("leader AS id_a", "leader AS id_b", "size")

    def expand(self, leader_pairs: DataFrame) -> DataFrame:
        """Expand leader pairs, including :attr:`own_pairs`, into all the owner pairs they represent."""
        pairs = materialize(leader_pairs)
        membership = materialize(self.hand_down(self.groups))
        leader_stats = KeyStats.of(membership, "leader")
        score_cols = pairs.drop(*PAIR_COLUMNS).columns
        inter_group = pairs.where("id_a != id_b")
        for side in "ab":
            group_owners = membership.selectExpr(
                f"leader AS id_{side}", f"owner AS owner_{side}"
            )
            inter_group = leader_stats.keyed(f"id_{side}").join(
                group_owners, spread(inter_group, *inter_group.columns)
            )
        inter_group = inter_group.selectExpr(
            "least(owner_a, owner_b) AS id_a",
            "greatest(owner_a, owner_b) AS id_b",
            *score_cols,
        )
        self_pairs = pairs.where("id_a = id_b").selectExpr(
            "id_a AS leader", *score_cols
        )
        duplicates = leader_stats.join(membership.select("leader", "owner"), self_pairs)
        intra_group = tiled_self_join(
            duplicates, "leader", largest=leader_stats.largest
        ).where("owner_a < owner_b")
        return inter_group.union(
            intra_group.select(
                "owner_a", "owner_b", *(f"{name}_a" for name in score_cols)
            )
        )
