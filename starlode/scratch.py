"""Intermediate tables in the cluster's shared directory.

Results that are read more than once, or that end an iteration of an iterative job, are written as
Parquet under ``spark.checkpoint.dir``. This protects them from executor loss, truncates their
lineage, and gives Spark accurate size statistics for choosing a join strategy.

Each application writes to its own uniquely named directory, which is deleted when the application
exits. A table's shuffle files are cleaned up as soon as the table is written.
"""

import tempfile
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starlode.operators.sizing import compact_small_output
from starlode.sources.filesystem import HadoopPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Free driver heap needed for the broadcasts of upcoming steps.
_DRIVER_HEADROOM_BYTES = 600 << 20

# Minimum delay between explicit GCs, as a multiple of the previous GC's duration.
_WORK_PER_COLLECTION = 2

# JVM descriptor for the MBeanServer.invoke parameters: MBean, operation, arguments, argument types.
_COMMAND_SIGNATURE = "(Ljavax/management/ObjectName;Ljava/lang/String;[Ljava/lang/Object;[Ljava/lang/String;)V"

_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_sweeper: ContextVar["_Sweeper | None"] = ContextVar("scratch_sweeper", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_writes: Counter[SparkSession] = Counter()
_writes_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    Only a local session may leave it unconfigured, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="starlode-")
        HadoopPath(context, shared_dir).make_temporary_folder()
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _get_application_dir(context: SparkContext, parent: str) -> str:
    app_dir = f"{parent.rstrip('/')}/starlode-{uuid.uuid4().hex}"
    HadoopPath(context, app_dir).make_temporary_folder()
    return app_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, inside the current :func:`scope` if there is one."""
    parent = _scope_dir.get()
    return (
        f"{parent}/{label}-{uuid.uuid4().hex}"
        if parent
        else new_app_scoped_path(spark, label)
    )


def new_app_scoped_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is retained until the application exits."""
    parent = _get_application_dir(spark.sparkContext, get_shared_dir(spark))
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits.

    Long-running jobs wrap each batch in a scope to keep scratch storage bounded.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        HadoopPath(spark.sparkContext, scope_dir).remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given."""
    return _store(compact_small_output(rows), reader or rows.sparkSession)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables.

    If the driver is low on memory, unused broadcasts are also freed between steps.
    """
    path = new_scratch_path(spark, "table")
    token = _sweeper.set(_Sweeper(spark.sparkContext))
    try:
        with scope(spark):
            return _store(compact_small_output(build()), spark, path)
    finally:
        _sweeper.reset(token)


class _Sweeper:
    """Triggers garbage collection to free unused broadcasts when the driver is low on memory.

    Every scan, stage and broadcast join uses megabytes of driver heap, regardless of row count.
    Spark frees that memory only after a GC, and the JVM tends to grow its heap instead of running
    one. Plan compilation also uses native memory, which the process retains after it is freed.
    """

    def __init__(self, context: SparkContext):
        self._context = context
        self._runtime = context._jvm.java.lang.Runtime.getRuntime()
        self._not_before = 0.0

    def sweep(self) -> None:
        """Request a GC if heap headroom is low and the cooldown since the last one has elapsed."""
        runtime, start = self._runtime, time.monotonic()
        headroom_bytes = (
            runtime.maxMemory() - runtime.totalMemory() + runtime.freeMemory()
        )
        if headroom_bytes < _DRIVER_HEADROOM_BYTES and start >= self._not_before:
            runtime.gc()
            _return_freed_memory(self._context)
            self._not_before = start + (time.monotonic() - start) * (
                1 + _WORK_PER_COLLECTION
            )


def _return_freed_memory(context: SparkContext) -> str | None:
    """Trim the JVM's native heap. Return the command's output, or ``None`` if it is unavailable."""
    jvm = context._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args = jvm.java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    ).toArray()
    # The class of ``mbean_server`` is JDK-internal, so look up the method on its interface.
    signature = jvm.java.lang.invoke.MethodType.fromMethodDescriptorString(
        _COMMAND_SIGNATURE, None
    )
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
    method = interface.getMethod("invoke", signature.parameterArray())
    with suppress(Py4JJavaError):
        return method.invoke(mbean_server, args)
    return None


def _store(rows: DataFrame, spark: SparkSession, path: str | None = None) -> DataFrame:
    path = path or new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    if sweeper := _sweeper.get():
        sweeper.sweep()
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_bucketed(rows: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Write a bucketed scratch table so that joins and aggregations on ``column`` avoid a shuffle.

    ``rows`` should come from ``repartition(n_buckets, column)`` to get one file per bucket. The
    catalog entry is only needed to declare the bucketing and is dropped afterwards.
    """
    spark = rows.sparkSession
    name = f"starlode_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        rows.write.bucketBy(n_buckets, column).saveAsTable(
            name, format="parquet", path=path
        )
    try:
        table = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read again.

    Other DataFrames are ignored.
    """
    for table in tables:
        if path := _table_paths.pop(table, None):
            HadoopPath(table.sparkSession.sparkContext, path).remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last active write ends, unless already configured."""
    with _writes_lock:
        is_managed = (
            _active_writes[spark]
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if is_managed:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_managed:
            with _writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    columns = [expr(aggregate).alias(name) for name, aggregate in metrics.items()]
    table = _store(
        compact_small_output(rows).observe(observation, *columns), rows.sparkSession
    )
    return table, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, n_rows="count(*)")
    return table, metrics["n_rows"]
