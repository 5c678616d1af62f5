"""Ranking and row numbering without moving a whole table or large group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, row_number

from starlode.operators.skew import KeyStats
from starlode.scratch import materialize
from starlode.session import create_local_df


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per key, adding a 1-based rank column if ``rank`` names one.

    Spark also applies this window group limit before the shuffle, so a hot key shuffles at most
    ``k`` rows from each partition.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rank_col = rank or "_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(rank_col, row_number().over(window)).where(
        f"{rank_col} <= {k}"
    )
    return ranked if rank else ranked.drop(rank_col)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive 0-based row numbers, ascending by the unique sort key ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. The offsets are broadcast as a table with one row per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _counter",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_counter"), count("*")).collect()
    )
    partition_starts = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=0
    )
    offsets = create_local_df(
        df.sparkSession,
        "_range int, _shift bigint",
        _range=[partition_id for partition_id, _, _ in partition_stats],
        _shift=[
            start - min_id
            for (_, min_id, _), start in zip(partition_stats, partition_starts)
        ],
    )
    with_offsets = sorted_df.join(broadcast(offsets), "_range")
    return with_offsets.selectExpr(*df.columns, f"_counter + _shift AS {output_col}")


def number_rows_per_key(
    df: DataFrame, key: str, order_by: str, output_col: str
) -> DataFrame:
    """Apply :func:`number_rows` within each non-null ``key``, supporting groups of any size."""
    numbered = number_rows(df, [key, order_by], output_col)
    offsets = KeyStats.of(numbered, key, _start=f"min({output_col})")
    return offsets.attach(numbered, "_start").selectExpr(
        *df.columns, f"{output_col} - _start AS {output_col}"
    )
