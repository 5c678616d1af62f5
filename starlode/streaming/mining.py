"""Itemset support counts and item similarity over a stream of interactions.

Both jobs deduplicate against the stored user-item pairs and recompute only the results that a
batch's new pairs can affect.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from starlode.functions.measures import Jaccard
from starlode.operators.baskets import filter_valid_ids
from starlode.operators.containment import as_itemset, join_containing_baskets
from starlode.operators.lsh import MinHash, colliding_pairs, merge_minhashes, signatures
from starlode.operators.pairs import PAIR_COLUMNS, flag_touched
from starlode.operators.sets import (
    IncrementalFamily,
    Occurrences,
    SetFamily,
    filter_by_keys,
    find_new_cells,
)
from starlode.operators.similarity import search_incremental, verify
from starlode.operators.skew import skew_join
from starlode.scratch import materialize
from starlode.sources.store import Change, append, upsert
from starlode.streaming.base import StreamingJob


class WatchSetSupport(StreamingJob):
    """Counts the users who have every product in each non-empty watch set.

    Output columns: ``set_id, support``.
    """

    def __init__(self, spark: SparkSession, path: str, watch_sets: DataFrame):
        super().__init__(spark, path)
        if "supports" not in self.store:
            itemsets = watch_sets.select("set_id", as_itemset("item_ids")).where(
                "size(items) > 0"
            )
            watched_items = itemsets.selectExpr("explode(items) AS item_id").distinct()
            initial_supports = upsert(
                itemsets.selectExpr("set_id", "0L AS support"), ["set_id"]
            )
            self.store.commit(
                {
                    "sets": append(itemsets),
                    "watched": append(watched_items),
                    "supports": initial_supports,
                }
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ids(stream).select("user_id", "item_id")

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        """Apply each set's support delta: matching baskets after the batch minus those before."""
        watched_rows = skew_join(
            batch, self.store.read("watched"), "item_id", "left_semi"
        )
        batch_cells = SetFamily.of(
            watched_rows, owner="item_id", member="user_id"
        ).cells
        stored_cells = self.store.read("cells", like=batch_cells)
        new_cells = find_new_cells(batch_cells, stored_cells)
        old_cells = skew_join(
            stored_cells, new_cells.select("member").distinct(), "member", "left_semi"
        )
        signed_cells = old_cells.selectExpr(
            "*", "explode(array(-1, 1)) AS sign"
        ).unionByName(new_cells.selectExpr("*", "1 AS sign"))
        baskets = materialize(
            signed_cells.selectExpr("owner", "struct(member, sign) AS member")
        )
        itemsets = self.store.read("sets")
        deltas = (
            join_containing_baskets(
                Occurrences(baskets), itemsets.select("items").distinct()
            )
            .groupBy("items")
            .agg(F.sum("member.sign").alias("gain"))
            .where("gain > 0")
        )
        supports = itemsets.join(deltas, "items").join(
            self.store.read("supports"), "set_id"
        )
        updated_supports = supports.selectExpr("set_id", "support + gain AS support")
        return {
            "cells": append(new_cells),
            "supports": upsert(updated_supports, ["set_id"]),
        }

    def result(self) -> DataFrame:
        return self.store.read("supports")


class SimilarItems(StreamingJob):
    """Maintains similar item pairs, matching the batch MinHash join at every commit.

    Output columns: ``id_a, id_b, similarity``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measure: Jaccard = Jaccard(),
        scheme: MinHash = MinHash(),
    ):
        super().__init__(spark, path)
        self._measure, self._scheme = measure, scheme

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("user_id", "item_id")

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        """Invalidate and recompute all pairs that involve an item with a new rater."""
        batch_cells = SetFamily.of(batch, owner="item_id", member="user_id").cells
        stored_cells = self.store.read("cells", like=batch_cells)
        new_cells = find_new_cells(batch_cells, stored_cells)

        measure = self._measure
        buckets = self._scheme.buckets()
        new_signatures = signatures(SetFamily(new_cells), self._scheme)
        stored_signatures = self.store.read("signatures", like=new_signatures)
        updated_signatures = materialize(
            merge_minhashes(stored_signatures, new_signatures)
        )
        all_signatures = updated_signatures.withColumn(
            "touched", lit(True)
        ).unionByName(
            stored_signatures.join(updated_signatures, "owner", "left_anti").withColumn(
                "touched", lit(False)
            )
        )
        item_buckets = all_signatures.select(
            "owner", "touched", explode(buckets).alias("bucket")
        )
        candidate_items = (
            filter_by_keys(item_buckets, item_buckets.where("touched"), "bucket")
            .select("owner")
            .distinct()
        )
        candidate_items = materialize(
            all_signatures.join(candidate_items, "owner", "left_semi")
        )

        def find_candidate_pairs(sets: SetFamily) -> DataFrame:
            set_signatures = candidate_items.join(
                sets.own_statistics, "owner", "left_semi"
            )
            options = {"either": "touched", "n_sets": sets.owners.n_keys}
            return materialize(
                colliding_pairs(set_signatures, buckets, measure, **options)
            )

        old_cells = skew_join(
            stored_cells, candidate_items.select("owner"), "owner", "left_semi"
        )
        raters = IncrementalFamily(old_cells, new_cells)
        pairs = search_incremental(
            raters, find_candidate_pairs, partial(verify, measure=measure)
        )
        pairs = pairs.select(*PAIR_COLUMNS, "similarity")
        stale_pairs = flag_touched(
            self.store.read("pairs", like=pairs), updated_signatures
        ).where("touched")
        return {
            "cells": append(new_cells),
            "signatures": upsert(updated_signatures, ["owner"]),
            "pairs": upsert(pairs, PAIR_COLUMNS, delete=stale_pairs),
        }

    def result(self) -> DataFrame:
        return self.store.read("pairs")
