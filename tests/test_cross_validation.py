"""Test the session config that keeps per-fold copies of the ratings off the Spark driver."""

import pytest
from starlode.operators.skew import SLICE_ROWS_SETTING
from starlode.session import clone_with_adaptive_broadcast


def test_cloned_session_preserves_config_and_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3m")
    cloned_session = clone_with_adaptive_broadcast(session)
    assert cloned_session.conf.get(SLICE_ROWS_SETTING) == "8"
    assert (
        cloned_session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "3m"
    )
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "3m"
