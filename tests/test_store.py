"""Tests for the table store's key-value semantics and atomic commits."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starlode.sources import store as store_module
from starlode.sources.store import (
    TableStore,
    append,
    upsert_if_greater,
    replace,
    upsert,
)
from tests.helpers import collect_sorted, table

SCHEMA = "key string, value int"


def test_upserts_and_deletes_match_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng, keys, expected = random.Random(5), [None, "", *"abcdef"], {}
    for step in range(8):
        upserts, deletes = dict.fromkeys(rng.sample(keys, 3), step), rng.sample(keys, 2)
        upserts_df = table(spark, SCHEMA, upserts.items())
        deletes_df = table(spark, "key string", zip(deletes))
        TableStore(spark, tmp_path).commit(
            {"t": upsert(upserts_df, ["key"], delete=deletes_df)}
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        actual = TableStore(spark, tmp_path).read("t").collect()
        assert dict(actual) == expected and len(actual) == len(expected)
    assert TableStore(spark, tmp_path).unused_folders()


def test_small_commits_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = TableStore(spark, tmp_path)
    store.commit(
        {"t": upsert(spark.range(50_000).selectExpr("id", "0 AS step"), ["id"])}
    )
    base_files = set(store.read("t").inputFiles())
    for step in (1, 2, 3):
        updates_df = spark.range(1).selectExpr("id", f"{step} AS step")
        store.commit(
            {"t": upsert(updates_df, ["id"], delete=spark.range(step, step + 1))}
        )
    assert base_files < set(store.read("t").inputFiles())
    assert collect_sorted(store.read("t").where("id < 5")) == [(0, 3), (4, 0)]


def test_lookup_prunes_partitions_and_reflects_later_commits(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(store_module.PARTITION_BYTES_SETTING, 8000)
    store = TableStore(session, tmp_path)
    keys = ["id", "kind"]
    df = session.range(0, 20_000, 1, 1).selectExpr("id", "0 AS kind", "0 AS step")
    store.commit({"t": upsert(df, keys).indexed_by(*keys)})
    lookup_keys = table(session, "id int, kind int", [(7, 1), (8, 1), (None, None)])
    actual = store.lookup("t", lookup_keys, "id")
    assert collect_sorted(actual) == [(7, 0, 0), (8, 0, 0)]
    assert 1 <= sum(str(tmp_path) in uri for uri in actual.inputFiles()) <= 3
    assert len(list(tmp_path.glob("data/*/hash_partition=*"))) > 8
    assert (
        store.lookup("t", lookup_keys, "kind").isEmpty() and not store.unused_folders()
    )

    updates_df = df.withColumn("step", df.step + 1)
    store.commit(
        {"t": upsert(updates_df.where("id IN (7, 9)"), keys, delete=df.where("id = 8"))}
    )
    assert collect_sorted(store.lookup("t", lookup_keys, "id")) == [(7, 0, 1)]
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store.commit({"t": upsert(updates_df, keys)})
    actual = store.lookup("t", lookup_keys, "id")
    assert collect_sorted(actual) == [(7, 0, 1), (8, 0, 1)]
    assert all(
        "_partition=" in uri for uri in actual.inputFiles() if str(tmp_path) in uri
    )


def test_index_writes_are_balanced_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(store_module.PARTITION_BYTES_SETTING, 8000)
    df = session.range(0, 20_000, 1, 1).selectExpr("id", "0 AS kind")
    TableStore(session, tmp_path).commit({"t": append(df).indexed_by("kind")})
    files = tmp_path.glob("data/*/hash_partition=*/part-*")
    row_counts = [pq.read_metadata(path).num_rows for path in files]
    assert sum(row_counts) == 20_000 and max(row_counts) < 5000


def test_upsert_if_greater_keeps_max_regardless_of_commit_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = TableStore(spark, tmp_path)
    for rows in (
        [("a", None), ("b", 9)],
        [("a", 5)],
        [("a", 7), ("c", 1)],
        [("a", 6), ("b", 2)],
    ):
        store.commit(
            {"t": upsert_if_greater(table(spark, SCHEMA, rows), ["key"], "value")}
        )
    assert collect_sorted(store.read("t")) == [("a", 7), ("b", 9), ("c", 1)]


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit(
        {"log": append(spark.range(2)), "state": replace(spark.range(1))}, step=1
    )
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        store.commit(
            {"log": append(spark.range(5)), "state": replace(failing_df)}, step=2
        )
    reopened = TableStore(spark, tmp_path)
    assert (reopened.read("log").count(), reopened.properties) == (2, {"step": 1})


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit({"log": append(spark.range(1))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"log": append(spark.range(5))})
    assert TableStore(spark, tmp_path).read("log").count() == 1


def test_reads_use_snapshot_isolation(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"t": replace(spark.range(2))})
    snapshot_df = store.read("t")
    store.commit({"t": replace(spark.range(5))})
    assert (snapshot_df.count(), store.read("t").count()) == (2, 5)


def test_missing_tables_and_changed_keys_raise_errors(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.commit({"t": upsert(spark.range(2), ["id"])})
    with pytest.raises(ValueError):
        store.commit({"t": append(spark.range(2))})
