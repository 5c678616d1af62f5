"""Test that shuffles stay balanced with a hot item in every basket and broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrame

from starlode.operators import sizing
from starlode.operators.containment import join_containing_baskets
from starlode.operators.frequent_pairs import frequent_pairs
from starlode.operators.sets import Occurrences
from starlode.operators.skew import SLICE_ROWS_SETTING

N_BASKETS = 6000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 64)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="module")
def occurrences(session):
    """Put item 0 in every basket and each other item in four, then add a basket with all items."""
    df = session.range(N_BASKETS).selectExpr(
        "id", "explode(array(0L, 1 + id div 4)) AS item"
    )
    df = df.selectExpr("item", "explode(array(id, -1L)) AS basket")
    return Occurrences.of(df, "item", "basket")


def max_shuffle_skew(df):
    """Return the highest max-to-mean partition size ratio among shuffles of over 1,000 rows."""
    spark, skew_ratios = df.sparkSession, []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            create_dataframe = spark._jsparkSession.internalCreateDataFrame
            shuffled_jdf = create_dataframe(node.execute(), node.schema(), False)
            partition_ids = DataFrame(shuffled_jdf, spark).selectExpr(
                "spark_partition_id() AS task"
            )
            counts = [
                count for _, count in partition_ids.groupBy("task").count().collect()
            ]
            if sum(counts) > 1000:
                skew_ratios.append(max(counts) * node.numPartitions() / sum(counts))
    return max(skew_ratios)


def test_containment_join_avoids_skew_with_hot_item(session, occurrences):
    itemsets = session.range(50).selectExpr("array_distinct(array(0L, id)) AS items")
    matches = join_containing_baskets(occurrences, itemsets)
    assert matches.count() == N_BASKETS + 1 + 49 * 5
    assert max_shuffle_skew(matches) < 2


def test_frequent_pairs_avoids_skew_with_hot_item(occurrences):
    pairs = frequent_pairs(occurrences, min_support=5)
    assert (
        pairs.where("item_a = 0 AND support = 5").count()
        == pairs.count()
        == N_BASKETS // 4
    )
    assert max_shuffle_skew(pairs) < 2


def test_task_count_scales_with_input_size(spark):
    assert sizing.estimate_task_count(spark.range(10)) <= 8
    assert sizing.estimate_task_count(spark.range(2**37)) == 2**14
