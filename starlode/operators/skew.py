"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only in some plan shapes, and only by input bytes, so
it misses joins whose skew is in the output. This module counts rows per key first. A key with more
rows than fit in one slice is *hot*, and is salted into slices by a hash of the row. Other keys
incur no overhead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from starlode.operators.sizing import fits_broadcast, prefilter_by_keys, spread
from starlode.scratch import materialize_with_metrics
from starlode.session import run_concurrently

SLICE_ROWS_SETTING = "spark.starlode.sliceRows"
DEFAULT_SLICE_ROWS = 4096

# Maximum number of keys to broadcast. The slice size grows until the hot keys fit this limit.
MAX_BROADCAST_KEYS = 500_000

# Rows sampled per slice to estimate key sizes when exact counts are not needed.
_SAMPLES_PER_SLICE = 64


def slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is salted into slices."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class KeyStats:
    """Per-key statistics: ``table`` has one row per key, with its row count in ``size``."""

    key: str
    table: DataFrame
    n_keys: int
    n_rows: int
    largest: int
    slice_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, min_size: int = 1, **agg_exprs: str
    ) -> "KeyStats":
        """Compute the row count and any extra SQL aggregates per key. Keys must not be null.

        Keys with fewer than ``min_size`` rows are excluded.
        """
        aggregates = (expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        key_counts = df.groupBy(key).agg(expr("count(*) AS size"), *aggregates)
        return cls.of_counts(key_counts.where(f"size >= {min_size}"), key)

    @classmethod
    def of_counts(cls, key_counts: DataFrame, key: str) -> "KeyStats":
        """Materialize statistics from a table that already has one row per key and its ``size``."""
        table, metrics = materialize_with_metrics(
            key_counts,
            n_keys="count(*)",
            n_rows="coalesce(sum(size), 0)",
            largest="coalesce(max(size), 0)",
        )
        min_slice_rows = math.ceil(metrics["n_rows"] / MAX_BROADCAST_KEYS)
        return cls(
            key,
            table,
            slice_rows=max(slice_rows(table.sparkSession), min_slice_rows),
            **metrics,
        )

    @classmethod
    def of_each(
        cls, df: DataFrame, keys: Sequence[str], **agg_exprs: str
    ) -> list["KeyStats"]:
        """Run :meth:`of` concurrently for several key columns."""
        builders = (partial(cls.of, df, key, **agg_exprs) for key in keys)
        return run_concurrently(df.sparkSession, *builders)

    @property
    def has_hot_keys(self) -> bool:
        return self.largest > self.slice_rows

    def keyed(self, name: str) -> "KeyStats":
        """Return the same statistics with the key column renamed to ``name``."""
        return replace(
            self, key=name, table=self.table.withColumnRenamed(self.key, name)
        )

    def attach(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Evaluate SQL expressions over the per-key statistics and join the results to ``df``."""
        return self.join(df, self.table.selectExpr(self.key, *columns), how)

    def join(
        self,
        df: DataFrame,
        other_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the key, salting hot keys in ``df`` and replicating them in ``other_df``.

        If ``other_df`` is small enough to broadcast, ``df`` is neither salted nor shuffled.
        """
        join_keys = [self.key, *also_on]
        if not self.has_hot_keys or fits_broadcast(other_df):
            return df.join(other_df, join_keys, how)
        return (
            self.sliced(df)
            .join(self.copied(other_df), [*join_keys, "slice"], how)
            .drop("slice")
        )

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot and can therefore be processed in one task."""
        return (
            df.join(self._hot_keys(), self.key, "left_anti")
            if self.has_hot_keys
            else df
        )

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return df.join(self._hot_keys(), self.key, "left_semi")

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by key, and additionally by slice for hot keys."""
        if not self.has_hot_keys:
            return spread(df, self.key)
        return spread(self.sliced(df), self.key, "slice").drop("slice")

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the salt column ``slice``. It is a row hash, so task retries are deterministic."""
        return self._with_slice(df, _hash_slice(df.columns, "n_slices"))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``slice`` of its key."""
        return self._with_slice(df, _explode_slices("n_slices"))

    def with_n_slices(self, df: DataFrame) -> DataFrame:
        """Add the ``n_slices`` of each row's key, which is null unless the key is hot."""
        if not self.has_hot_keys:
            return df.withColumn("n_slices", lit(None).cast("long"))
        return df.join(self._hot_keys(), self.key, "left")

    def _hot_keys(self) -> DataFrame:
        hot_keys = self.table.where(f"size > {self.slice_rows}")
        return broadcast(
            hot_keys.selectExpr(self.key, f"ceil(size / {self.slice_rows}) AS n_slices")
        )

    def _with_slice(self, df: DataFrame, number: Column) -> DataFrame:
        return self.with_n_slices(df).withColumn("slice", number).drop("n_slices")


def skew_join(
    df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run :meth:`KeyStats.join` without precomputed statistics, counting keys only for a shuffle.

    If given, ``origin`` is counted instead of ``df``. It should be cheaper to compute and must
    contain each key at least as often.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(other_df):
        return df.join(other_df, join_keys, how)
    hashed_df, hashed_other_df = (
        x.withColumn("_key", xxhash64(*join_keys)) for x in (df, other_df)
    )
    stats_input = (
        hashed_df if origin is None else origin.withColumn("_key", xxhash64(*join_keys))
    )
    key_stats = KeyStats.of(
        stats_input, "_key", min_size=slice_rows(df.sparkSession) + 1
    )
    if not key_stats.has_hot_keys:
        return df.join(other_df, join_keys, how)
    return key_stats.join(hashed_df, hashed_other_df, how, also_on=join_keys).drop(
        "_key"
    )


def tiled_self_join(
    df: DataFrame,
    key: str,
    *,
    left: str = "true",
    right: str = "true",
    either: str | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Self-join ``df`` on ``key``, returning the two sides as ``*_a`` and ``*_b`` columns.

    ``left`` and ``right`` are SQL predicates that filter each side; ``either`` must hold on at
    least one side. All candidate generation uses this join, with keys and predicates chosen to
    leave only plausible pairs. Keys that are still hot are partitioned into a grid of tiles, so no
    task processes more than one slice of either side. ``df`` is read several times and should be
    cheap to compute. ``largest``, a known upper bound on rows per key, can avoid the pass that
    detects hot keys.
    """
    if either:
        df = prefilter_by_keys(df, df.where(either).select(key))
        predicates = [
            (f"({left}) AND ({either})", right),
            (f"({left}) AND NOT ({either})", f"({right}) AND ({either})"),
        ]
        first, second = (
            tiled_self_join(df, key, left=a, right=b, largest=largest)
            for a, b in predicates
        )
        return first.unionByName(second)

    value_columns = [name for name in df.columns if name != key]
    left_df = df.where(left)
    right_df = df.where(right)
    join_keys = [key]
    grids = _tile_grids(df, key, left, right, largest)
    if grids is not None:
        left_df = _assign_tiles(left_df, key, grids, own="a", every="b")
        right_df = _assign_tiles(right_df, key, grids, own="b", every="a")
        join_keys += ["slice_a", "slice_b"]
    left_df = left_df.selectExpr(
        *join_keys, *(f"{name} AS {name}_a" for name in value_columns)
    )
    right_df = right_df.selectExpr(
        *join_keys, *(f"{name} AS {name}_b" for name in value_columns)
    )
    matches = spread(left_df, *join_keys).join(
        spread(right_df, *join_keys).hint("merge"), join_keys
    )
    return matches.drop("slice_a", "slice_b")


def _tile_grids(
    df: DataFrame, key: str, left: str, right: str, largest: int | None
) -> DataFrame | None:
    """Return each hot key's slice count per join side, or ``None`` if there are no hot keys.

    If there are too many hot keys to broadcast, the tile size grows until few enough remain.
    """
    rows_per_slice = slice_rows(df.sparkSession)
    if largest is not None and largest <= rows_per_slice:
        return None
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    grids, metrics = materialize_with_metrics(
        df.sample(fraction, seed=0)
        .groupBy(key)
        .agg(
            expr(
                f"greatest(ceil(count_if({left}) / {fraction * rows_per_slice}D), 1) AS n_slices_a"
            ),
            expr(
                f"greatest(ceil(count_if({right}) / {fraction * rows_per_slice}D), 1) AS n_slices_b"
            ),
        )
        .where("n_slices_a * n_slices_b > 1"),
        n_hot="count(*)",
        n_slices="sum(greatest(n_slices_a, n_slices_b))",
    )
    if metrics["n_hot"] > MAX_BROADCAST_KEYS:
        scale_factor = math.ceil(metrics["n_slices"] / MAX_BROADCAST_KEYS)
        scaled_counts = (
            f"ceil(n_slices_{side} / {scale_factor}) AS n_slices_{side}"
            for side in "ab"
        )
        grids = grids.selectExpr(key, *scaled_counts).where(
            "n_slices_a * n_slices_b > 1"
        )
    return grids if metrics["n_hot"] else None


def _assign_tiles(
    df: DataFrame, key: str, grids: DataFrame, own: str, every: str
) -> DataFrame:
    return (
        df.join(broadcast(grids), key, "left")
        .withColumn(f"slice_{own}", _hash_slice(df.columns, f"n_slices_{own}"))
        .withColumn(f"slice_{every}", _explode_slices(f"n_slices_{every}"))
    )


def _hash_slice(columns: Sequence[str], n_slices: str) -> Column:
    row_hash = f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
    return expr(f"if({n_slices} > 1, pmod({row_hash}, {n_slices}), 0L)")


def _explode_slices(n_slices: str) -> Column:
    return expr(f"explode(sequence(0L, coalesce({n_slices}, 1L) - 1))")
