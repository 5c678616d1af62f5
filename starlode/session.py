"""Spark session helpers."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance and memory use, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 6

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(
    app_name: str = "starlode",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_with_adaptive_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session clone that picks broadcast joins by AQE runtime statistics, not file size.

    Parquet compresses repetitive data so well that millions of rows can fall below the broadcast
    threshold.
    """
    session = spark.newSession()
    settings = spark.conf.getAll
    settings.setdefault(
        _AQE_BROADCAST_THRESHOLD_SETTING, spark.conf.get(_BROADCAST_THRESHOLD_SETTING)
    )
    settings[_BROADCAST_THRESHOLD_SETTING] = "-1"
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and scratch scope.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(spark: SparkSession, schema: str, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from local values without starting a Python worker."""
    if not any(len(values) for values in columns.values()):
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.table(columns), schema)
