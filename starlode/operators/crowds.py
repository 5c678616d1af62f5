"""Cluster owners by their popular members and the values they have for them.

A few very popular items link nearly every pair of users. Two sets that share *only* such members
have the same relationship as their clusters, so a search can compare clusters instead of individual
owners, and join owners on the remaining members only.
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starlode.functions.sketches import fingerprint
from starlode.operators.sets import SetFamily
from starlode.operators.skew import MAX_BROADCAST_KEYS, KeyStats
from starlode.scratch import materialize


def popularity_threshold(family: SetFamily) -> int:
    """Return the owner count above which a member generates more pairs than there are cells."""
    n_cells = family.members.n_rows
    return max(math.isqrt(n_cells), math.ceil(n_cells / MAX_BROADCAST_KEYS))


class OwnerClusters:
    """Clusters of owners with identical popular members and values; the smallest id is leader."""

    def __init__(self, family: SetFamily):
        self._family = family
        popular_members = family.members.table.where(
            f"size > {popularity_threshold(family)}"
        )
        self._popular = broadcast(popular_members.select("member"))

    @property
    def other_cells(self) -> DataFrame:
        """The cells whose member is not popular."""
        return self._family.cells.join(self._popular, "member", "left_anti")

    @cached_property
    def membership(self) -> DataFrame:
        """The ``owner, leader`` mapping for every owner with a popular member."""
        hash_columns = ", ".join(
            name for name in self._popular_cells.columns if name != "owner"
        )
        by_owner = self._popular_cells.groupBy("owner")
        profiles = materialize(
            by_owner.agg(expr(f"{fingerprint(hash_columns)} AS profile"))
        )
        cluster_stats = KeyStats.of(profiles, "profile", leader="min(owner)")
        return materialize(
            cluster_stats.attach(profiles, "leader").select("owner", "leader")
        )

    @cached_property
    def sizes(self) -> KeyStats:
        """The number of owners per ``leader``."""
        return KeyStats.of(self.membership, "leader")

    @cached_property
    def leaders(self) -> SetFamily:
        """The popular members of each cluster's leader."""
        leader_ids = self.membership.where("owner = leader").select("owner")
        cells = self._family.owners.join(self._popular_cells, leader_ids, "left_semi")
        return SetFamily(materialize(cells))

    @property
    def _popular_cells(self) -> DataFrame:
        return self._family.cells.join(self._popular, "member", "left_semi")
