"""Incrementally maintained tables.

Each class wraps one table store. Every step is an atomic, idempotent commit, so a failure leaves
the last complete version intact and reapplying input is a no-op. To recover, rerun all steps.
A refresh first looks up the stored rows relevant to the update and processes only those.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starlode.functions.correlation import (
    WEIGHT_DECIMALS,
    pearson_terms,
    pearson_weight,
)
from starlode.functions.measures import Jaccard, SimilarityMeasure
from starlode.functions.ratings import MeanMode
from starlode.operators import aggregates
from starlode.operators.containment import with_support
from starlode.operators.cooccurrence import correlations, sum_over_shared_members
from starlode.operators.itemsets import frequent_itemsets
from starlode.operators.pairs import PAIR_COLUMNS, flag_touched
from starlode.operators.ratings import RATING_KEYS, latest, filter_newer_updates
from starlode.operators.sets import (
    IncrementalFamily,
    Occurrences,
    SetFamily,
    filter_by_keys,
    find_new_cells,
)
from starlode.operators.similarity import (
    exact_join,
    prefix_candidates,
    search_incremental,
)
from starlode.operators.skew import skew_join
from starlode.scratch import materialize
from starlode.sources.store import Change, TableStore, append, upsert_if_greater, upsert


def base_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and item, with a null ``update_no`` so any update wins."""
    return latest(ratings).selectExpr(
        *RATING_KEYS, "rating", "bigint(NULL) AS update_no"
    )


def build_ratings_upsert(ratings: DataFrame) -> Change:
    """Build an upsert for one row per user and item, keeping the highest ``update_no``."""
    return upsert_if_greater(ratings, RATING_KEYS, "update_no")


class CurrentRatings:
    """Table with one ``user_id, item_id, rating, update_no`` row per user and item."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def create(self, ratings: DataFrame) -> None:
        """Create the base table if it does not exist."""
        if "ratings" not in self._store:
            self._store.commit({"ratings": build_ratings_upsert(base_ratings(ratings))})

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates with one commit per ``batch_no``. Batches may be reordered or replayed.

        The highest ``update_no`` is selected at read time (merge-on-read), so the cost depends on
        batch size rather than table size. Already applied batches are skipped by checksum.
        """
        update_ids = updates.select("batch_no", "update_no").distinct()
        checksums = update_ids.groupBy("batch_no").agg(
            expr("bit_xor(xxhash64(update_no))")
        )
        for batch_no, checksum in sorted(checksums.collect()):
            checksum_key = f"delivery_{batch_no}"
            if self._store.properties.get(checksum_key) != checksum:
                latest_updates = latest(
                    updates.where(f"batch_no = {batch_no}"), "update_no"
                )
                change = build_ratings_upsert(
                    latest_updates.select(*RATING_KEYS, "rating", "update_no")
                )
                self._store.commit({"ratings": change}, **{checksum_key: checksum})

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._store.read("ratings")

    def compare_with(self, snapshot: DataFrame) -> DataFrame:
        """Diff the table against ``snapshot``, adding ``previous_rating`` and ``change_kind``."""
        previous = snapshot.selectExpr(*RATING_KEYS, "rating AS previous_rating")
        change_kind = """CASE WHEN previous_rating IS NULL THEN 'inserted'
                              WHEN rating != previous_rating THEN 'changed'
                              ELSE 'unchanged' END AS change_kind"""
        joined = self.read().join(previous, RATING_KEYS, "left")
        return joined.selectExpr(
            *RATING_KEYS, "rating", "previous_rating", "update_no", change_kind
        )


class ProductTotals:
    """Rating totals per product, with a record of the review loads already applied."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def merge(self, reviews: DataFrame) -> None:
        """Merge complete review loads, keyed by ``loaded_at``, skipping those already applied."""
        per_load = aggregates.rating_totals(reviews, ["asin", "loaded_at"])
        applied_loads = self._store.read("loads", like=per_load.select("loaded_at"))
        pending = materialize(per_load.join(applied_loads, "loaded_at", "left_anti"))
        deltas = pending.drop("loaded_at")
        totals = aggregates.merge_totals(
            self._store.read("totals", like=deltas), deltas, "asin"
        )
        new_loads = pending.select("loaded_at").distinct()
        self._store.commit(
            {"totals": upsert(totals, ["asin"]), "loads": append(new_loads)}
        )

    def read(self) -> DataFrame:
        """Return the current ``asin, n_ratings, rating_avg`` rows."""
        return self._store.read("totals").select(
            "asin", "n_ratings", aggregates.rating_avg()
        )


class SimilarItems:
    """Exact similarity self-join of items by their raters, stored with the rater sets."""

    def __init__(
        self, spark: SparkSession, path: str, measure: SimilarityMeasure = Jaccard()
    ):
        self._store = TableStore(spark, path)
        self._measure = measure

    def create(self, ratings: DataFrame) -> None:
        """Create the table of similar pairs from ``ratings`` if it does not exist."""
        if "pairs" not in self._store:
            raters = SetFamily.of(ratings, owner="item_id", member="user_id")
            pairs = exact_join(raters, self._measure).select(
                *PAIR_COLUMNS, "similarity"
            )
            sizes = upsert(raters.owners.table.select("owner", "size"), ["owner"])
            cells = append(raters.cells).indexed_by("owner", "member")
            self._store.commit(
                {
                    "cells": cells,
                    "sizes": sizes.indexed_by("owner"),
                    "pairs": upsert(pairs, PAIR_COLUMNS),
                }
            )

    def read(self) -> DataFrame:
        """Return the current ``id_a, id_b, similarity`` rows."""
        return self._store.read("pairs")

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply new ratings, recomputing only the pairs with an item that gained a rater.

        Returns every pair that is similar before or after the update, with ``similarity_before``,
        ``similarity_after`` and ``change_kind``.
        """
        incoming = SetFamily.of(updates, owner="item_id", member="user_id").cells
        new_cells = find_new_cells(
            incoming, self._store.lookup("cells", incoming, "member")
        )
        raters = IncrementalFamily(self._cells_around(new_cells), new_cells)
        stored_pairs = flag_touched(self.read(), raters.grown)

        def find_candidates(sets: SetFamily) -> DataFrame:
            affected_pairs = stored_pairs.where("touched").select(*PAIR_COLUMNS)
            for id_col in PAIR_COLUMNS:
                owner_ids = sets.own_statistics.selectExpr(f"owner AS {id_col}")
                affected_pairs = skew_join(
                    affected_pairs, owner_ids, id_col, "left_semi"
                )
            candidates = prefix_candidates(sets, self._measure, touching=raters.grown)
            return candidates.unionByName(affected_pairs).distinct()

        scored = materialize(
            search_incremental(raters, find_candidates, self._before_and_after)
        )
        to_upsert = scored.where("change_kind IN ('added', 'rescored')")
        pairs = upsert(
            to_upsert.selectExpr(*PAIR_COLUMNS, "similarity_after AS similarity"),
            PAIR_COLUMNS,
            delete=scored.where("change_kind = 'removed'"),
        )
        updated_items = raters.owners.table.where("size > old_size")
        sizes = upsert(updated_items.select("owner", "size"), ["owner"])
        self._store.commit({"cells": append(new_cells), "sizes": sizes, "pairs": pairs})
        unchanged = stored_pairs.where("NOT touched")
        return scored.union(
            unchanged.selectExpr(
                *PAIR_COLUMNS, "similarity", "similarity", "'unchanged'"
            )
        )

    def _cells_around(self, new_cells: DataFrame) -> DataFrame:
        """Look up the stored cells of updated items and of items that may be or have been similar.

        A candidate must share enough of its raters with the updated items, which prunes very
        popular items.
        """
        lookup_cells = partial(self._store.lookup, "cells")
        updated_item_cells = lookup_cells(new_cells, "owner").unionByName(new_cells)
        overlaps = materialize(
            lookup_cells(updated_item_cells, "member").groupBy("owner").count()
        )
        with_sizes = self._store.lookup("sizes", overlaps, "owner").join(
            overlaps, "owner"
        )
        candidates = with_sizes.where(
            col("count") >= self._measure.needed_with_any("size")
        )
        return lookup_cells(
            candidates.select("owner").union(new_cells.select("owner")), "owner"
        )

    def _before_and_after(self, raters: SetFamily, pairs: DataFrame) -> DataFrame:
        """Score pairs before and after the update in one pass over their shared raters.

        A cell's ``value`` is true if the cell existed before the update.
        """
        measure = self._measure
        overlaps = (
            raters.shared_cells(pairs)
            .groupBy(*PAIR_COLUMNS, "size_a", "size_b")
            .agg(
                expr("count(*) AS n_common"),
                expr("count_if(value_a AND value_b) AS n_old"),
            )
        )
        with_old_counts = raters.describe_pairs(overlaps, "old_size").select(
            *PAIR_COLUMNS,
            measure.similarity().alias("similarity_after"),
            measure.accepts().alias("is_similar"),
            col("n_old").alias("n_common"),
            col("old_size_a").alias("size_a"),
            col("old_size_b").alias("size_b"),
        )
        change_kind = """CASE WHEN NOT was_similar THEN 'added'
                              WHEN NOT is_similar THEN 'removed'
                              WHEN similarity_before != similarity_after THEN 'rescored'
                              ELSE 'unchanged' END AS change_kind"""
        return (
            with_old_counts.withColumn("similarity_before", measure.similarity())
            .withColumn("was_similar", measure.accepts())
            .where("was_similar OR is_similar")
            .selectExpr(
                *PAIR_COLUMNS, "similarity_before", "similarity_after", change_kind
            )
        )


class ItemWeights:
    """Pearson correlations of item pairs with two or more co-raters, stored with the ratings."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def create(self, ratings: DataFrame) -> None:
        """Create the weights table from ``ratings`` if it does not exist."""
        if "weights" not in self._store:
            base = materialize(base_ratings(ratings))
            cells = base.selectExpr(
                "item_id AS owner", "user_id AS member", "rating AS value"
            )
            weights = correlations(SetFamily(cells), weight=MeanMode.EXACT)
            ratings_upsert = build_ratings_upsert(base).indexed_by(*RATING_KEYS)
            self._store.commit(
                {"ratings": ratings_upsert, "weights": upsert(weights, PAIR_COLUMNS)}
            )

    def read(self) -> DataFrame:
        """Return the current ``id_a, id_b, n_common, weight`` rows."""
        return self._store.read("weights")

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert new and changed ratings, and recompute the pairs with an updated co-rating.

        Returns those pairs, with their ``n_common`` and ``weight`` before and after the update.
        """
        lookup_ratings = partial(self._store.lookup, "ratings")
        pending = materialize(
            filter_newer_updates(updates, lookup_ratings(updates, "user_id"))
        )

        def get_related_keys(key_col: str) -> DataFrame:
            return (
                lookup_ratings(pending, key_col)
                .select(*RATING_KEYS)
                .union(pending.select(*RATING_KEYS))
            )

        # A pair changes only if a user rated both items and updated at least one of the ratings.
        # Every co-rater of such a pair has therefore rated an updated item.
        relevant = filter_by_keys(
            lookup_ratings(get_related_keys("item_id"), "user_id"),
            get_related_keys("user_id"),
            "item_id",
        )
        cells = (
            relevant.selectExpr(*RATING_KEYS, "rating AS old")
            .join(pending, RATING_KEYS, "full")
            .selectExpr(
                "item_id AS owner",
                "user_id AS member",
                "struct(old, coalesce(rating, old) AS new, rating IS NOT NULL AS updated) AS value",
            )
        )
        terms = {
            **pearson_terms("value_a.old", "value_b.old", "_before"),
            **pearson_terms("value_a.new", "value_b.new", "_after"),
            "n_updated": "int(value_a.updated OR value_b.updated)",
        }
        updated_items = pending.selectExpr("item_id AS owner").distinct()
        sums = sum_over_shared_members(
            SetFamily(materialize(cells)), terms, touching=updated_items
        )
        weights = (
            F.round(pearson_weight(MeanMode.EXACT, suffix), WEIGHT_DECIMALS).alias(
                f"weight{suffix}"
            )
            for suffix in ("_before", "_after")
        )
        changed = materialize(
            sums.where("n_updated > 0").select(
                *PAIR_COLUMNS, "n_common_before", "n_common_after", *weights
            )
        )
        to_upsert = changed.selectExpr(
            *PAIR_COLUMNS, "n_common_after AS n_common", "weight_after AS weight"
        )
        self._store.commit(
            {
                "ratings": build_ratings_upsert(pending),
                "weights": upsert(to_upsert, PAIR_COLUMNS),
            }
        )
        return changed


class FrequentItemsets:
    """Itemsets that occur in at least ``min_support`` baskets, stored with the baskets."""

    def __init__(
        self, spark: SparkSession, path: str, item: str, basket: str, min_support: int
    ):
        self._store = TableStore(spark, path)
        self._columns = (item, basket)
        self._min_support = min_support

    def create(self, interactions: DataFrame) -> None:
        """Create the table of frequent itemsets from ``interactions`` if it does not exist."""
        if "sets" not in self._store:
            occurrences = Occurrences.of(interactions, *self._columns)
            sets = upsert(frequent_itemsets(occurrences, self._min_support), ["items"])
            cells = append(occurrences.cells).indexed_by("owner", "member")
            self._store.commit({"cells": cells, "sets": sets})

    def read(self) -> DataFrame:
        """Return the current ``items, support`` rows."""
        return self._store.read("sets")

    def refresh(self, interactions: DataFrame) -> DataFrame:
        """Apply new interactions, mining only the items in baskets that gained an item.

        Returns every frequent set with ``support_before``, ``support_after`` and ``change_kind``.
        """
        lookup_cells = partial(self._store.lookup, "cells")
        previous = self.read().toDF("items", "support_before")
        incoming = Occurrences.of(interactions, *self._columns).cells
        new_cells = find_new_cells(incoming, lookup_cells(incoming, "member"))
        old_cells = materialize(
            lookup_cells(
                lookup_cells(new_cells, "member").unionByName(new_cells), "owner"
            )
        )
        mined = frequent_itemsets(
            Occurrences(old_cells.unionByName(new_cells)), self._min_support
        )
        mined = materialize(
            mined.toDF("items", "support_after").join(previous, "items", "left")
        )

        newly_frequent = mined.where("support_before IS NULL").drop("support_before")
        added = with_support(Occurrences(old_cells), newly_frequent)
        added = added.withColumnRenamed("support", "support_before")
        changed = materialize(
            mined.where("support_after > support_before").unionByName(added)
        )
        sets = upsert(
            changed.selectExpr("items", "support_after AS support"), ["items"]
        )
        self._store.commit({"cells": append(new_cells), "sets": sets})

        unchanged = previous.join(changed, "items", "left_anti")
        change_kind = f"""CASE WHEN support_before < {self._min_support} THEN 'added'
                               WHEN support_before < support_after THEN 'grown'
                               ELSE 'unchanged' END AS change_kind"""
        all_itemsets = changed.unionByName(
            unchanged.withColumn("support_after", col("support_before"))
        )
        return all_itemsets.selectExpr(
            "items", "support_before", "support_after", change_kind
        )
