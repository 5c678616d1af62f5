"""Test helpers for building small DataFrames and collecting results as Python objects."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlode.operators.sets import SetFamily
from tests.plan_audit import watching_writes

RATING_SCHEMA = "user_id bigint, item_id bigint, rating int"


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted(df):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows):
    """Sort expected rows in the same order as :func:`collect_sorted`."""
    return sorted(rows, key=repr)


def make_set_family(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return SetFamily.of(table(spark, "o bigint, m bigint", rows), "o", "m")


def build_inverted_index(sets):
    index = defaultdict(set)
    for set_id, members in sets.items():
        for member in members:
            index[member].add(set_id)
    return dict(index)


def generate_clustered_sets(seed, n_sets=90, n_members=60):
    """Generate noisy copies of base sets of widely varying size. Many share one hot member."""
    rng = random.Random(seed)
    sizes = [1, 1, 2, 3, 4, 6, 9, 14, 25, 40]
    base_sets = [rng.sample(range(1, n_members), size) for size in sizes]
    sets = {}
    for set_id in range(n_sets):
        members = {member for member in rng.choice(base_sets) if rng.random() < 0.85}
        members.update(rng.sample(range(1, n_members), rng.choice([0, 0, 1, 2])))
        if not members or rng.random() < 0.4:
            members.add(0)
        sets[set_id] = members
    return sets


def best_seller_ratings(n_users):
    """Generate skewed ratings where every user rates three best-sellers and a long-tail item.

    The first 60 users also rate one more item in common.
    """
    rng = random.Random(n_users)
    pairs = [
        (u, i) for u in range(n_users) for i in (0, 1, 2, 10 + u // 2, *[5][: u < 60])
    ]
    return [(u, i, 1 + 2 * i % 5 if u < 60 else rng.randint(1, 5)) for u, i in pairs]


def dozen_best_seller_ratings(n_users):
    """Generate ratings where every user rates 5 of 12 best-sellers, then a long-tail item."""
    rng = random.Random(n_users)
    pairs = [
        (u, i) for u in range(n_users) for i in [*rng.sample(range(12), 5), 20 + u // 2]
    ]
    return [(user, item, rng.randint(1, 5)) for user, item in pairs]


def read_non_null_rows(data_dir, name, *columns):
    """Read the given columns of a warehouse table, dropping rows where any of them is null."""
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).drop_null()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def group_users_by_item(rows):
    """Map each item to its set of users, given ``(user, item, ...)`` rows."""
    users_by_item = defaultdict(set)
    for user, item, *_ in rows:
        users_by_item[item].add(user)
    return dict(users_by_item)


def read_part_files(path):
    """Concatenate the part files in a directory in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(path).glob("part-*"))
    )


def write_lines(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def vectors(factors):
    return {row[0]: np.array(row.features) for row in factors.collect()}


def solve_user_factors(item_factors, rows, regularization=0.5):
    """Solve a ridge regression on each user's ratings, holding the item factors fixed."""
    ratings_by_user = defaultdict(list)
    user_factors = {}
    for user, item, rating in rows:
        if None not in (user, item, rating):
            ratings_by_user[user].append((item_factors[item], rating - 3))
    for user, ratings in ratings_by_user.items():
        x, y = map(np.array, zip(*ratings))
        penalty = regularization * len(y) * np.eye(x.shape[1])
        user_factors[user] = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return user_factors


def assert_optimal_factors(user_factors, item_factors, rows, regularization=0.5):
    expected = solve_user_factors(item_factors, rows, regularization)
    assert set(user_factors) == set(expected)
    for user in user_factors:
        assert user_factors[user] == pytest.approx(expected[user], abs=1e-4)


def count_materialized_rows(action, having=()):
    """Run ``action`` and return its result and the number of rows written to scratch tables.

    Only tables that contain all the columns in ``having`` are counted.
    """
    counts = []

    def record_row_count(df, path):
        if set(having) <= set(df.columns):
            counts.append(
                sum(part.count_rows() for part in pq.ParquetDataset(path).fragments)
            )

    with watching_writes(record_row_count):
        return action(), sum(counts)
