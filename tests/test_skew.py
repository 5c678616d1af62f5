"""Test that salting and tiling redistribute skewed work without changing results."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from starlode.operators import skew
from starlode.operators.baskets import collect_paged_lists
from starlode.operators.dictionary import Dictionary
from starlode.operators.ranking import number_rows, top_per_key
from starlode.operators.skew import KeyStats, tiled_self_join
from tests.helpers import sort_rows, collect_sorted, table
from tests.plan_audit import get_physical_plan

# Key 0 is a hot key with a third of the rows.
SKEWED_ROWS = [(0 if n % 3 == 0 else n % 41, n) for n in range(300)]


@pytest.fixture
def rows(strained):
    return table(strained, "key int, n int", SKEWED_ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, rows, how):
    right_df = table(
        strained, "key int, tag string", [(0, "a"), (0, "b"), (1, "c"), (99, "d")]
    )
    stats = KeyStats.of(rows, "key")
    assert stats.has_hot_keys
    assert collect_sorted(stats.join(rows, right_df, how)) == collect_sorted(
        rows.join(right_df, "key", how)
    )


def test_hot_key_is_split_into_slices_near_configured_size(rows):
    slice_counts = KeyStats.of(rows, "key").sliced(rows).groupBy("key", "slice").count()
    assert slice_counts.agg(F.max("count")).first()[0] <= 16
    assert slice_counts.where("key != 0 AND slice != 0").isEmpty()


def test_hot_key_count_is_bounded(strained, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 5)
    stats = KeyStats.of(strained.range(1000).selectExpr("id % 50 AS key"), "key")
    assert stats.slice_rows == 200
    assert not stats.has_hot_keys


@pytest.mark.parametrize("either", [None, "n % 5 = 0"])
def test_tiled_self_join_returns_every_pair_once(rows, either):
    matches = tiled_self_join(
        rows, "key", left="n < 200", right="n > 50", either=either
    )
    expected = [
        (key, a, b)
        for key, a in SKEWED_ROWS
        for other_key, b in SKEWED_ROWS
        if key == other_key
        and a < 200
        and b > 50
        and (not either or a % 5 == 0 or b % 5 == 0)
    ]
    assert collect_sorted(matches) == sort_rows(expected)


def test_tile_size_grows_when_hot_keys_exceed_broadcast_limit(strained, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    df = strained.range(600).selectExpr("if(id < 200, 0, id % 40) AS key", "id AS n")
    grids = skew._tile_grids(df, "key", "true", "true", None).collect()
    assert [grid.key for grid in grids] == [0] and grids[0].n_slices_a > 1
    assert tiled_self_join(df, "key").count() == 210**2 + 39 * 10**2


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_on_composite_key(strained, rows, how):
    rows = rows.selectExpr("key", "nullif(n % 2, key) AS parity", "n")
    right_df = table(
        strained, "key int, parity int, tag string", [(0, 1, "a"), (0, None, "b")]
    )
    join_keys = ["key", "parity"]
    assert collect_sorted(
        skew.skew_join(rows, right_df, join_keys, how)
    ) == collect_sorted(rows.join(right_df, join_keys, how))


def test_hot_key_pairs_are_distributed_across_all_partitions(rows):
    partition_counts = (
        tiled_self_join(rows, "key").groupBy(spark_partition_id()).count()
    )
    counts = [row["count"] for row in partition_counts.collect()]
    assert len(counts) == 8
    assert max(counts) < 0.25 * sum(counts)


def test_top_per_key_limits_rows_before_shuffle(rows, capsys):
    top_df = top_per_key(rows, ["key"], [desc("n")], 2, rank="place")
    assert collect_sorted(top_df.where("key = 0")) == [(0, 294, 2), (0, 297, 1)]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = random.Random(1).sample(range(-(2**61), 2**61), 500)
    numbered = number_rows(table(session, "id bigint", zip(ids)), ["id"], "idx")
    assert dict(numbered.collect()) == {
        value: idx for idx, value in enumerate(sorted(ids))
    }


def test_number_rows_plan_size_is_independent_of_partition_count(spark):
    def get_plan_length(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", False)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        return len(
            re.sub(
                r"\d+",
                "",
                get_physical_plan(number_rows(session.range(999), ["id"], "n")),
            )
        )

    assert get_plan_length(2) == get_plan_length(40)


def test_dictionary_round_trip_in_code_point_order(any_session):
    ids = ["", " ", "007", "10", "2", "A", "a", "\uff5e", "\U0001f331"]
    df = table(any_session, "id string", zip([*reversed(ids), *["2"] * 30, None]))
    dictionary = Dictionary.of(df, "id", "code")
    assert dict(dictionary.table.collect()) == {
        value: code for code, value in enumerate(ids)
    }
    decoded = dictionary.decode(dictionary.encode(df).drop("id"))
    assert collect_sorted(decoded.select("id")) == collect_sorted(df.dropna())


def test_saved_dictionary_decodes_pairs_and_lists(any_session, tmp_path):
    ids = ["", " ", "007", "10", "2"]
    original = Dictionary.of(table(any_session, "id string", zip(ids)), "id", "code")
    original.table.write.parquet(str(tmp_path / "ids"))
    dictionary = Dictionary.read(any_session, str(tmp_path / "ids"))
    assert len(dictionary) == len(ids)

    pairs = [(0, 4), *[(2, 1)] * 30]
    decoded = dictionary.decode(
        table(any_session, "a bigint, b bigint", pairs), x="a", y="b"
    )
    assert collect_sorted(decoded.select("x", "y")) == [
        (ids[a], ids[b]) for a, b in pairs
    ]

    lists = [None, [], [4, 0, 4, 3], [None, 9, 1], *[[2, 1]] * 30, list(range(5)) * 400]
    df = table(any_session, "code array<bigint>", zip(lists))
    expected = [
        (codes, codes and list(map(dict(enumerate(ids)).get, codes))) for codes in lists
    ]
    assert collect_sorted(dictionary.decode_lists(df, "code", "id")) == sort_rows(
        expected
    )


def test_pages_concatenate_to_full_list(rows):
    pages = (
        collect_paged_lists(rows.union(rows), "key", "n", "ns", 7)
        .where("key = 0")
        .orderBy("page")
    )
    values = [n for key, n in SKEWED_ROWS if key == 0]
    expected = [
        (0, start // 7, values[start : start + 7]) for start in range(0, len(values), 7)
    ]
    assert list(map(tuple, pages.collect())) == expected
