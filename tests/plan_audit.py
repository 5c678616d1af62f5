"""Physical plan checks for a query's result and every table it writes."""

import re
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

_FORBIDDEN_PLAN_PATTERNS = {
    "a cross join": "CartesianProduct|BroadcastNestedLoopJoin",
    "Python for every row": "BatchEvalPython",
    "a window over a whole table": r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)",
}

_write_listener = ContextVar("watcher", default=None)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def audit_plan(df):
    plan = get_physical_plan(df)
    for violation, pattern in _FORBIDDEN_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"{violation} in\n{plan}"


def run_with_plan_audit(query, *args):
    """Run a query, audit the plans of its Parquet writes and result, and return the result."""
    with watching_writes(lambda df, path: audit_plan(df)):
        result = query(*args)
    audit_plan(result)
    return result


def capture_scans(action):
    """Return ``(columns, is_shuffled)`` for each scan that feeds the action's Parquet writes."""

    def visit(node, is_shuffled):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan"):
            scans.append((set(node.schema().fieldNames()), is_shuffled))
        if name == "Exchange" or "CoGroups" in name:
            is_shuffled = name == "Exchange"
        for i in range(children.size()):
            visit(children.apply(i), is_shuffled)

    def visit_plan(df, path):
        visit(df._jdf.queryExecution().executedPlan().initialPlan(), False)

    scans = []
    with watching_writes(visit_plan):
        action()
    return scans


@contextmanager
def watching_writes(watcher):
    """Call ``watcher(df, path)`` after each Parquet write in this thread or its child threads."""
    token = _write_listener.set(watcher)
    try:
        yield
    finally:
        _write_listener.reset(token)


def patch_write_tracking():
    """Return the ``DataFrameWriter.parquet`` patch required by :func:`watching_writes`."""
    original_write = DataFrameWriter.parquet

    def write_and_notify(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if watcher := _write_listener.get():
            watcher(writer._df, path)

    return patch.object(DataFrameWriter, "parquet", write_and_notify)
