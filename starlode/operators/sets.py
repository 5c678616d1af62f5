"""Row-based set representation shared by similarity search, itemset mining and correlation.

An *owner* has a set of *members*: an item and its raters, a user and their items, or a product and
the baskets that contain it. Each membership is one row, called a *cell*. Sets are never collected
into arrays, so a single set can be as large as the table.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc, lit, row_number

from starlode.functions import sketches
from starlode.functions.sketches import BITMAP_COLUMNS
from starlode.operators.pairs import PAIR_COLUMNS, symmetrize_pairs
from starlode.operators.sizing import prefilter_by_keys, spread
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import materialize
from starlode.session import run_concurrently

# Columns required to compute cheap bounds on a pair's overlap.
PROFILE_COLUMNS = ("size", *BITMAP_COLUMNS)


def min_prefix_matches(overlap: Column) -> Column:
    """Return the prefix matches a pair needs before verification, given the required ``overlap``.

    Requiring a quarter of the overlap instead of one match (Wang, Li and Feng, "Can we beat the
    prefix filtering?", 2012) scans slightly more rows but yields far fewer false positives.
    """
    return ceil(overlap / 4)


def prefix_min_remaining(overlap: Column) -> Column:
    """Return the lowest ``remaining`` value that the prefix filter must scan.

    If two sets share ``overlap`` members, the rarest :func:`min_prefix_matches` of them have at
    least this ``remaining`` in both sets. Frequent members outside the prefix, which would produce
    close to a cross join, can be excluded from the join.
    """
    return overlap - min_prefix_matches(overlap) + 1


def find_new_cells(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Materialize the distinct ``incoming`` cells that are not in ``existing``.

    The large existing table is first semi-joined with the small incoming batch, so it is scanned
    but not shuffled.
    """
    join_keys = ["owner", "member"]
    return materialize(
        incoming.join(
            existing.join(incoming, join_keys, "left_semi"), join_keys, "left_anti"
        )
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join the materialized ``df`` with ``keys_df`` on ``key``. Small key sets avoid a shuffle."""
    return skew_join(df, materialize(keys_df.select(key).distinct()), key, "left_semi")


class SetFamily:
    """Sets backed by a materialized table of distinct ``owner, member`` rows and optional ``value``.

    ``summaries`` are SQL aggregates added to both the owner and member statistics.
    """

    def __init__(self, cells: DataFrame, **summaries: str):
        self.cells = cells
        self._summaries = summaries

    @classmethod
    def of(cls, df: DataFrame, owner: str, member: str) -> "SetFamily":
        """Build a family from two columns or SQL expressions, dropping duplicates and null ids."""
        cells = df.selectExpr(f"{owner} AS owner", f"{member} AS member")
        return cls(
            materialize(
                cells.where("owner IS NOT NULL AND member IS NOT NULL").distinct()
            )
        )

    @cached_property
    def owners(self) -> KeyStats:
        """Per-owner statistics: set ``size``, bitmap and ``fingerprint``."""
        return KeyStats.of(self.cells, "owner", **self._owner_summaries())

    @cached_property
    def sizes(self) -> KeyStats:
        """Per-owner statistics for callers that do not need the bitmap or fingerprint.

        Those columns account for most of the bytes in ``owners``, which is reused if already cached.
        """
        return vars(self).get("owners") or KeyStats.of(
            self.cells, "owner", **self._summaries
        )

    def _owner_summaries(self) -> dict[str, str]:
        sketch_aggs = {
            "fingerprint": sketches.fingerprint("member"),
            **sketches.bitmap_aggregates("member"),
        }
        return sketch_aggs | self._summaries

    @cached_property
    def members(self) -> KeyStats:
        """Per-member statistics, where ``size`` is the number of sets containing the member."""
        return KeyStats.of(self.cells, "member", **self._summaries)

    @property
    def own_statistics(self) -> DataFrame:
        """The rows of ``owners`` restricted to the sets in this family."""
        return self.owners.table

    def both_axes(self) -> list[KeyStats]:
        """Compute ``owners`` and ``members`` concurrently."""
        return run_concurrently(
            self.cells.sparkSession, lambda: self.owners, lambda: self.members
        )

    def ranked_cells(self, *stat_cols: str, min_size: int = 1) -> DataFrame:
        """Return cells whose member is in multiple sets, with owner ``stat_cols`` and ``remaining``.

        Members are ordered by ``popularity``. ``remaining`` is an upper bound on the number of set
        members from the current one onward, and is exact for non-hot sets. Sets too large to sort
        in one task are ranked using a popularity histogram, where ties share a rank.
        """
        owner_stats, member_stats = self.both_axes()
        cells = self.cells.select("owner", "member")
        if min_size > 1:
            eligible_owners = owner_stats.table.where(f"size >= {min_size}").select(
                "owner"
            )
            cells = owner_stats.join(cells, eligible_owners, "left_semi")
        cells = member_stats.attach(cells, "size AS popularity").where("popularity > 1")
        stats_df = owner_stats.table.select("owner", *stat_cols)

        window = Window.partitionBy("owner").orderBy(desc("popularity"), desc("member"))
        rank = row_number().over(window).cast("bigint")
        ranked = (
            owner_stats.ordinary(cells)
            .withColumn("remaining", rank)
            .join(stats_df, "owner")
        )
        if owner_stats.has_hot_keys:
            hot_cells = owner_stats.hot(cells)
            running_count = F.sum("count").over(
                Window.partitionBy("owner").orderBy(desc("popularity"))
            )
            histogram = hot_cells.groupBy("owner", "popularity").count()
            ranks = (
                histogram.withColumn("remaining", running_count)
                .drop("count")
                .join(stats_df, "owner")
            )
            ranked = ranked.unionByName(
                owner_stats.join(hot_cells, ranks, also_on=["popularity"])
            )
        return ranked

    def describe_pairs(
        self, pairs: DataFrame, *stat_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Join owner statistics to both sides of each pair as ``*_a`` and ``*_b`` columns."""
        for side in "ab":
            columns = (f"{name} AS {name}_{side}" for name in stat_cols)
            pairs = self.owners.keyed(f"id_{side}").attach(pairs, *columns, how=how)
        return pairs

    def shared_cells(self, pairs: DataFrame) -> DataFrame:
        """Return one row per member in the intersection of each distinct pair of sets.

        Columns: ``id_a, id_b, size_a, size_b, member``, plus ``value_a, value_b`` if cells have
        values. Only the smaller set is expanded, so a very large set adds no per-pair cost. The
        larger set's bitmap filters out most non-matching members before the shuffle.
        """

        def larger_set_expr(name: str) -> str:
            return f"if(size_a <= size_b, {name}_b, {name}_a)"

        probes = self.describe_pairs(
            pairs.select(*PAIR_COLUMNS), *PROFILE_COLUMNS
        ).selectExpr(
            "if(size_a <= size_b, id_a, id_b) AS owner",
            f"{larger_set_expr('id')} AS larger",
            *(f"{larger_set_expr(name)} AS {name}" for name in BITMAP_COLUMNS),
            *PAIR_COLUMNS,
            "size_a",
            "size_b",
        )
        cells = prefilter_by_keys(
            self.cells, symmetrize_pairs(pairs, "owner", "partner").select("owner")
        )
        smaller = self.owners.join(cells, spread(probes, *PAIR_COLUMNS))
        larger = cells.withColumnsRenamed({"owner": "larger", "value": "larger_value"})
        shared = smaller.where(sketches.bitmap_might_contain("member")).join(
            larger, ["larger", "member"]
        )
        columns = [*PAIR_COLUMNS, "size_a", "size_b", "member"]
        if "value" in self.cells.columns:
            columns.append("if(size_a <= size_b, value, larger_value) AS value_a")
            columns.append("if(size_a <= size_b, larger_value, value) AS value_b")
        return shared.selectExpr(*columns)

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Return ``id_a, id_b, size_a, size_b, n_common`` for the distinct pairs that overlap."""
        by_pair = self.shared_cells(pairs).groupBy(*PAIR_COLUMNS, "size_a", "size_b")
        return by_pair.agg(count("*").alias("n_common"))


class Occurrences(SetFamily):
    """Input to itemset mining: owners are items and members are the baskets containing them."""

    @cached_property
    def owners(self) -> KeyStats:
        """Per-item support as ``size``. Omits bitmaps and fingerprints, which mining does not use."""
        return KeyStats.of(self.cells, "owner")


class IncrementalFamily(SetFamily):
    """A family with newly added members. A cell's ``value`` is true if it predates the update.

    Owners have an ``old_size`` and count as duplicates only if their sets were also equal before
    the update.
    """

    def __init__(self, old_cells: DataFrame, new_cells: DataFrame):
        flagged = (
            cells.select("owner", "member", lit(is_old).alias("value"))
            for cells, is_old in ((old_cells, True), (new_cells, False))
        )
        super().__init__(materialize(DataFrame.union(*flagged)))

    @property
    def grown(self) -> DataFrame:
        """The ``owner`` of each set with at least one new member."""
        return self.owners.table.where("size > old_size").select("owner")

    def _owner_summaries(self) -> dict[str, str]:
        return super()._owner_summaries() | {
            "fingerprint": sketches.fingerprint("member, value"),
            "old_size": "count_if(value)",
        }


class Subfamily(SetFamily):
    """A family restricted to ``selected_owners``, reusing the parent's statistics as bounds."""

    def __init__(self, parent: SetFamily, selected_owners: DataFrame):
        super().__init__(
            materialize(parent.owners.join(parent.cells, selected_owners, "left_semi"))
        )
        self._whole = parent
        self._chosen = selected_owners

    @property
    def own_statistics(self) -> DataFrame:
        return self.owners.table.join(self._chosen, "owner", "left_semi")

    @property
    def owners(self) -> KeyStats:
        return self._whole.owners

    @property
    def members(self) -> KeyStats:
        return self._whole.members
