"""Find a column's most frequent values in one pass, without shuffling the input rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id

from starlode.scratch import materialize_with_metrics

# A sketch tracking m values over n rows miscounts or omits at most factor * n / m rows per value.
_SKETCH_ERROR_FACTOR = 5.25


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.002) -> DataFrame:
    """Return ``column, estimate`` for values in at least ``min_share`` of the non-null rows.

    There are no false negatives, and no value below half that share is reported. An estimate is off
    by at most a quarter of ``min_share`` times the row count: each input partition is summarised by
    its own sketch, and the sketches' errors sum to no more than that bound.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be in [0.0001, 1], got {min_share}")
    sketch_size = math.ceil(4 * _SKETCH_ERROR_FACTOR / min_share)
    partition_sketches, metrics = materialize_with_metrics(
        df.where(col(column).isNotNull())
        .select(column, spark_partition_id().alias("part"))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k({column}, {sketch_size}, {sketch_size}) AS top"),
            count("*").alias("n_rows"),
        ),
        n_rows="coalesce(sum(n_rows), 0)",
    )
    return (
        partition_sketches.select(inline("top"))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .where(col("estimate") >= 0.75 * min_share * metrics["n_rows"])
    )
