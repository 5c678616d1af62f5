"""Partitioning and broadcast decisions based on Spark's table size estimates."""

from pyspark.sql import DataFrame, SparkSession

# Target input size per task before a step with high row fan-out.
_BYTES_PER_TASK = 1 << 20

# Above this input size per task, the task count grows beyond spark.sql.shuffle.partitions.
_MAX_BYTES_PER_TASK = 64 << 20

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_MAX_BLOCKS_PER_BUCKET = 32

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all cores before a fan-out, adding partitions as the input grows.

    The explicit count stops adaptive query execution (AQE) from coalescing partitions that are
    only small before the fan-out.
    """
    return df.repartition(estimate_task_count(df), *columns)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for an expensive operation on ``df`` from its source table sizes."""
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    target_tasks = max(
        spark.sparkContext.defaultParallelism, sum(sizes) // _BYTES_PER_TASK
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(target_tasks, shuffle_partitions), known_bytes // _MAX_BYTES_PER_TASK
    )


def estimate_bucket_count(spark: SparkSession, n_blocks: int) -> int:
    """Estimate the number of buckets, and therefore tasks, for blocks of a few megabytes each."""
    default_buckets = min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(max(default_buckets, n_blocks // _MAX_BLOCKS_PER_BUCKET), _MAX_BUCKETS)


def compact_small_output(df: DataFrame) -> DataFrame:
    """Repartition results of small inputs to avoid writing one tiny file per shuffle partition.

    This is a no-op when AQE partition coalescing is enabled, since AQE already handles it.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true":
        return df
    n_files = estimate_task_count(df)
    is_small = 2 * n_files < int(conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_files) if is_small else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` if only the keys fit a broadcast; otherwise return ``df``.

    This lets a small batch scan a large table without shuffling it.
    """
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(keys_df, keys_df.columns, "left_semi")
