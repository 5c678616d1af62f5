"""Test that incremental tables match a full rebuild despite replayed or out-of-order updates."""

import pyarrow.dataset as ds
import pytest

from starlode.jobs.incremental import (
    CurrentRatings,
    FrequentItemsets,
    ItemWeights,
    ProductTotals,
    SimilarItems,
)
from starlode.operators.aggregates import product_ratings
from starlode.operators.itemsets import frequent_itemsets
from starlode.operators.sets import Occurrences
from starlode.sources.store import TableStore
from starlode.sources.store import PARTITION_BYTES_SETTING
from starlode.sources.tables import load_table, load_tables
from tests.helpers import RATING_SCHEMA, collect_sorted, table
from tests.plan_audit import watching_writes


@pytest.fixture
def inputs(spark, awkward_dir):
    """Return the ratings, the updates, and the ratings with deduplicated updates appended."""
    ratings, updates = load_tables(spark, awkward_dir, "ratings", "rating_updates")
    appended = updates.selectExpr(
        "update_no + 1000000", "user_id", "item_id", "rating", "ts"
    )
    return ratings, updates, ratings.union(appended.distinct())


def test_batch_merge_is_idempotent_and_order_independent(spark, inputs, tmp_path):
    ratings, updates, all_ratings = inputs
    for batch_no in (3, 1, 3, 2, 1):
        merged = CurrentRatings(spark, tmp_path / "merged")
        merged.create(ratings)
        merged.merge(updates.where(f"batch_no = {batch_no}"))
    assert TableStore(spark, tmp_path / "merged").version == 4
    rebuilt = CurrentRatings(spark, tmp_path / "rebuilt")
    rebuilt.create(all_ratings)
    assert collect_sorted(merged.read().drop("update_no")) == collect_sorted(
        rebuilt.read().drop("update_no")
    )


def test_replayed_review_loads_are_not_double_counted(spark, awkward_dir, tmp_path):
    reviews = load_table(spark, awkward_dir, "reviews")
    for load_filter in ("loaded_at < '2023-09-01'", "loaded_at > '2023-09-01'", "true"):
        ProductTotals(spark, tmp_path).merge(reviews.where(load_filter))
    merged = ProductTotals(spark, tmp_path).read().drop("n_ratings")
    assert collect_sorted(merged) == collect_sorted(product_ratings(reviews))


@pytest.mark.parametrize("kind", [SimilarItems, ItemWeights])
def test_incremental_refresh_matches_full_rebuild(spark, inputs, tmp_path, kind):
    ratings, updates, all_ratings = inputs
    kind(spark, tmp_path / "kept").create(ratings)
    for batch_filter in ("batch_no > 1", "batch_no = 1"):
        kind(spark, tmp_path / "kept").refresh(updates.where(batch_filter))
    rebuilt = kind(spark, tmp_path / "rebuilt")
    refreshed = kind(spark, tmp_path / "kept")
    rebuilt.create(all_ratings)
    assert collect_sorted(refreshed.read()) == collect_sorted(rebuilt.read())

    replay_changes = refreshed.refresh(updates)
    assert (
        replay_changes.where("change_kind != 'unchanged'")
        if kind is SimilarItems
        else replay_changes
    ).isEmpty()
    assert collect_sorted(refreshed.read()) == collect_sorted(rebuilt.read())


@pytest.mark.parametrize("kind", [SimilarItems, ItemWeights])
def test_single_update_reads_and_writes_only_affected_partitions(spark, tmp_path, kind):
    item_expr = (
        "explode(array(0L, 10 * (id div 5) + 1, 10 * (id div 5) + 2)) AS item_id"
    )
    columns = ["id AS line_no", "id AS user_id", item_expr, "int(id % 5) AS rating"]
    spark = spark.newSession()
    spark.conf.set(PARTITION_BYTES_SETTING, 2500)
    ratings = spark.range(5000).selectExpr(*columns)
    stored_table = kind(spark, tmp_path)
    written_row_counts = []
    stored_table.create(ratings)
    partitions = list(tmp_path.glob("data/*/hash_partition=*"))
    files_read = set()

    def record_io(df, path):
        written_row_counts.append(ds.dataset(path).count_rows())
        files_read.update(name for name in df.inputFiles() if str(tmp_path) in name)

    with watching_writes(record_io):
        changes = stored_table.refresh(
            table(spark, f"update_no bigint, {RATING_SCHEMA}", [(1, 7, 1, 5)])
        )
    assert sum(written_row_counts) < 400
    assert len(files_read) < len(partitions) / 2
    changed_pairs = (
        changes.where("change_kind != 'unchanged'") if kind is SimilarItems else changes
    )
    assert collect_sorted(changed_pairs.select("id_a", "id_b")) == [
        (1, 2) if kind is SimilarItems else (0, 1)
    ]


def test_refresh_handles_duplicate_sets_that_stay_identical_or_diverge(spark, tmp_path):
    rows = [(item, user, item, 5) for item in range(30) for user in (1, 2)]
    updates = [(0, 3, item, 5) for item in range(20)] + [
        (0, user, 0, 5) for user in (4, 5)
    ]
    stored_table = SimilarItems(spark, tmp_path)
    stored_table.create(table(spark, f"line_no bigint, {RATING_SCHEMA}", rows))
    changes = stored_table.refresh(
        table(spark, f"update_no bigint, {RATING_SCHEMA}", updates)
    )
    assert sorted(
        collect_sorted(changes.groupBy("similarity_after", "change_kind").count())
    ) == [
        (2 / 5, "removed", 10),
        (3 / 5, "rescored", 19),
        (2 / 3, "rescored", 19 * 10),
        (1.0, "unchanged", 19 * 9 + 45),
    ]


def test_refreshed_frequent_itemsets_match_full_rebuild(spark, awkward_dir, tmp_path):
    interactions = load_table(spark, awkward_dir, "interactions")
    stored_table = FrequentItemsets(spark, tmp_path, "item_id", "user_id", 60)
    stored_table.create(interactions.where("category != '07'"))
    changes, replay_changes = (
        stored_table.refresh(interactions.where("category = '07'")) for _ in range(2)
    )
    assert {row.change_kind for row in changes.collect()} >= {"added", "grown"}
    assert {row.change_kind for row in replay_changes.collect()} == {"unchanged"}
    expected = frequent_itemsets(Occurrences.of(interactions, "item_id", "user_id"), 60)
    assert collect_sorted(stored_table.read()) == collect_sorted(expected)
