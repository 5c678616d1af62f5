"""Test that scratch tables are written to the shared directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starlode import scratch
from starlode.session import run_concurrently


@pytest.fixture
def session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_DIR_SETTING, str(tmp_path))
    return session


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_tables_are_written_to_checkpoint_dir(session, tmp_path):
    materialized, metrics = scratch.materialize_with_metrics(
        session.range(5), total="sum(id)"
    )
    assert metrics == {"total": 10}
    assert get_input_paths(materialized) and all(
        tmp_path in file.parents for file in get_input_paths(materialized)
    )


def test_scope_removes_only_its_own_tables(session, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    outer_df = scratch.materialize(session.range(3))
    with scratch.scope(session):
        (inner_df,) = run_concurrently(
            session, lambda: scratch.materialize(session.range(3))
        )
    assert not any(file.exists() for file in get_input_paths(inner_df))
    assert outer_df.count() == 3
    assert (tmp_path / "theirs").exists()


def test_only_scratch_tables_can_be_released(session, tmp_path):
    session.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = session.read.parquet(str(tmp_path / "theirs"))
    scratch_df = scratch.materialize(external_df)
    scratch.release(scratch_df, external_df)
    assert not any(file.exists() for file in get_input_paths(scratch_df))
    assert all(file.exists() for file in get_input_paths(external_df))


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_small_result_writes_few_files_regardless_of_partition_count(session, n_rows):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * session.sparkContext.defaultParallelism
    )
    df = session.range(1000).where(f"id < {n_rows}").selectExpr("-id AS n").distinct()
    materialized, count = scratch.materialize_with_count(df)
    assert (
        count == n_rows
        and len(get_input_paths(materialized))
        <= session.sparkContext.defaultParallelism
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("heap_mb, n_collections", [(750, 3), (4000, 0)])
def test_gc_runs_between_steps_only_on_low_memory_driver(
    spark, monkeypatch, heap_mb, n_collections
):
    # Mock a JVM with 300 MB of its heap in use.
    runtime = Mock(
        maxMemory=lambda: heap_mb << 20, totalMemory=lambda: 300 << 20, freeMemory=int
    )
    context, sweeper_cls = Mock(), scratch._Sweeper
    context._jvm.java.lang.Runtime.getRuntime.return_value = runtime
    monkeypatch.setattr(scratch, "_Sweeper", lambda _: sweeper_cls(context))
    monkeypatch.setattr(scratch, "_WORK_PER_COLLECTION", 0)

    def build():
        return scratch.materialize(scratch.materialize(spark.range(5)).where("id > 1"))

    assert (
        scratch.materialize(scratch.materialize_with_cleanup(spark, build)).count() == 3
    )
    assert runtime.gc.call_count == n_collections


def test_low_memory_driver_trims_native_heap(spark, monkeypatch):
    reports = []
    trim_heap = scratch._return_freed_memory
    monkeypatch.setattr(
        scratch, "_return_freed_memory", lambda x: reports.append(trim_heap(x))
    )
    monkeypatch.setattr(scratch, "_DRIVER_HEADROOM_BYTES", 1 << 60)
    assert scratch.materialize_with_cleanup(spark, lambda: spark.range(5)).count() == 5
    assert len(reports) == 1 and "Trim native heap" in reports[0]
