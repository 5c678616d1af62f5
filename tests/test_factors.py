"""Test factor model optimality, accuracy, persistence and exact top-k recommendations."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from starlode.functions.ratings import FIVE_STAR_SCALE
from starlode.jobs import models
from starlode.operators.evaluation import hit_rate
from tests.helpers import (
    RATING_SCHEMA,
    collect_sorted,
    table,
)

LARGE_ID = 3_000_000_000
RATING_COLUMNS = ("user_id", "item_id", "rating")


def generate_polarized_ratings(n_users):
    """Generate ratings for two user groups with opposite preferences.

    Every user rates item 0. The output includes duplicate rows and nulls.
    """
    rng = np.random.default_rng(0)
    rows = [
        (LARGE_ID + user, int(item), 5 if (user + item) % 2 else 1)
        for user in range(n_users)
        for item in [0, *rng.choice(np.arange(1, 30), 4, replace=False)]
    ]
    return [*rows, *rows[:7], (None, 1, 5), (LARGE_ID, None, 5), (1, 1, None)]


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_clamp_returns_null_for_null_and_nan_predictions(spark):
    predictions = table(
        spark, "p double", [(None,), (math.nan,), (0.2,), (3.3,), (math.inf,)]
    )
    clamped = predictions.select(FIVE_STAR_SCALE.clamp(col("p"))).collect()
    assert [row[0] for row in clamped] == [None, None, 1.0, 3.3, 5.0]


def test_hit_rate_counts_each_relevant_item_once(spark):
    holdout = [
        (1, 10, 5),
        (1, 10, 4),
        (1, 20, 4),
        (1, 30, 3),
        (2, 10, 5),
        (3, 10, 5),
        (None, 1, 5),
    ]
    ranked_items = [(1, 30, 1), (1, 10, 2), (2, 10, 1), (2, 20, 2)]
    recommendations = table(
        spark, "user_id bigint, item_id bigint, rec_rank int", ranked_items
    )
    assert collect_sorted(
        hit_rate(recommendations, table(spark, RATING_SCHEMA, holdout))
    ) == [(4, 2, 0.5, 0.375)]
