"""Pearson weights for large numbers of set pairs, without shuffling a row per member of each pair.

Pairs are hash-partitioned into blocks, and each block receives one array copy of every set it
needs. Sets too large to collect stay in row form, and their pairs are correlated with joins.

The module is pickled by value because executors do not have this package installed.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from starlode.functions.arrays import numbered
from starlode.functions.correlation import pearson_weight
from starlode.functions.ratings import MeanMode
from starlode.operators.cooccurrence import correlate_pairs
from starlode.operators.pairs import PAIR_COLUMNS
from starlode.operators.sets import SetFamily
from starlode.operators.sizing import estimate_bucket_count, prefilter_by_keys
from starlode.operators.skew import KeyStats, slice_rows
from starlode.scratch import materialize

register_pickle_by_value(sys.modules[__name__])

# Target number of cells across the pairs of one block, as a multiple of the join slice size.
_BLOCK_SIZE = 128

# Approximate number of member lookups per batch within a task.
_LOOKUPS = 1 << 18

SUM_COLUMNS = ("sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def with_weights(
    family: SetFamily, df: DataFrame, id_cols: Sequence[str], by: str, means: MeanMode
) -> DataFrame:
    """Add ``n_common, weight`` for the two sets in ``id_cols``, dropping rows with weight 0.

    ``df`` must be materialized. Rows with the same ``by`` value should have sets in common.
    """
    stats_a, stats_b = (family.owners.keyed(id_col) for id_col in id_cols)
    non_hot_df = stats_b.ordinary(stats_a.ordinary(df)).select(*df.columns)
    weight = pearson_weight(means).alias("weight")
    weighted = _with_sums(family, non_hot_df, id_cols, by).select(
        *df.columns, "n_common", weight
    )
    if family.owners.has_hot_keys:
        hot_df = materialize(
            stats_a.hot(df).unionByName(stats_b.hot(stats_a.ordinary(df)))
        )
        hot_df = _with_ordered_pair(hot_df, id_cols)
        weights = correlate_pairs(
            family, hot_df.select(*PAIR_COLUMNS).distinct(), means
        )
        weighted = weighted.unionByName(
            hot_df.join(weights, PAIR_COLUMNS).drop(*PAIR_COLUMNS)
        )
    return weighted.where("weight != 0")


def _with_ordered_pair(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return df.withColumns({"id_a": least(*id_cols), "id_b": greatest(*id_cols)})


def _with_sums(
    family: SetFamily, df: DataFrame, id_cols: Sequence[str], by: str
) -> DataFrame:
    """Add sums over shared members, keeping pairs of non-hot sets that share at least two."""
    spark = df.sparkSession
    owner_stats = family.owners
    group_stats = KeyStats.of(df, by)
    # Weight the mean by size, since a set appears in roughly as many pairs as it has members.
    sizes = owner_stats.table.where(f"size <= {owner_stats.slice_rows}")
    (mean_size,) = sizes.selectExpr("coalesce(sum(size * size) / sum(size), 0)").first()
    n_blocks = max(
        1, math.ceil(group_stats.n_rows * mean_size / (_BLOCK_SIZE * slice_rows(spark)))
    )
    block_expr = f"pmod(xxhash64({by}, slice), {n_blocks}) AS block"
    blocked_df = group_stats.sliced(df).selectExpr(*df.columns, block_expr)

    block_owners = blocked_df.selectExpr(
        "block AS receiver", f"explode(array({', '.join(id_cols)})) AS owner"
    )
    cells = prefilter_by_keys(
        owner_stats.ordinary(family.cells), block_owners.select("owner")
    )
    sets = (
        cells.where("member IS NOT NULL AND value IS NOT NULL")
        .repartition("owner")
        .groupBy("owner")
        .agg(expr("collect_list(struct(member, value)) AS cells"))
    )
    n_tasks = estimate_bucket_count(spark, n_blocks)
    block_sets = (
        block_owners.distinct()
        .join(sets.hint("merge"), "owner")
        .selectExpr(
            "receiver", "owner", "cells.member AS members", "cells.value AS values"
        )
        .repartition(n_tasks, "receiver")
    )
    pairs = _with_ordered_pair(blocked_df.repartition(n_tasks, "block"), id_cols)
    schema = df.selectExpr(
        "*", "0L AS n_common", *(f"0D AS {name}" for name in SUM_COLUMNS)
    ).schema
    cogrouped = pairs.groupBy("block").cogroup(block_sets.groupBy("receiver"))
    return cogrouped.applyInArrow(_sum_block, schema.simpleString())


def _sum_block(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    columns = sets["owner"], pairs["id_a"], pairs["id_b"]
    ids = numbered(
        pa.concat_arrays([chunk for column in columns for chunk in column.chunks])
    )
    sizes = np.zeros(ids.max() + 1, np.int64)
    sizes[: len(sets)] = pc.list_value_length(sets["members"]).to_numpy()
    members, values = (
        sets[name].combine_chunks().flatten() for name in ("members", "values")
    )
    arrays = SetArrays(sizes, numbered(members), values)

    n_common, *sums = arrays.sums(ids[len(sets) :].reshape(2, -1))
    result = pairs.drop_columns(["block", *PAIR_COLUMNS])
    for name, column in zip(
        ["n_common", *SUM_COLUMNS], [n_common.astype(np.int64), *sums]
    ):
        result = result.append_column(name, pa.array(column))
    return result.filter(n_common > 1)


class SetArrays:
    """Task-local, integer-indexed sets built from flattened arrays of member indices and values.

    Cells are reindexed in order of set, then member.
    """

    def __init__(self, sizes: np.ndarray, members: np.ndarray, values: pa.Array):
        self.sizes = sizes.astype(np.int64)
        self.starts = np.cumsum(sizes) - sizes
        cell_keys = np.repeat(np.arange(len(sizes)), sizes) << 32 | members
        order = np.argsort(cell_keys)
        self._cells = cell_keys[order]
        self.members = members[order]
        self.values = values.take(order)
        self._numbers = self.values.to_numpy(zero_copy_only=False).astype(np.float64)

    def owner_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the set index of each cell."""
        return self._cells[cells] >> 32

    def find(
        self, owners: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (owner, member) pairs and return the input positions and cell indices of matches."""
        lookup_keys = owners << 32 | members
        cell_idx = np.minimum(
            np.searchsorted(self._cells, lookup_keys), len(self._cells) - 1
        )
        match_idx = np.flatnonzero(self._cells[cell_idx] == lookup_keys)
        return match_idx, cell_idx[match_idx]

    def sums(self, pairs: np.ndarray) -> np.ndarray:
        """Compute ``n_common`` and :data:`SUM_COLUMNS` for a ``(2, n_pairs)`` array of set indices.

        Members of each pair's smaller set are looked up in the larger one. Weights are symmetric,
        so swapping the two sets is safe.
        """
        smaller, larger = np.where(
            self.sizes[pairs[0]] <= self.sizes[pairs[1]], pairs, pairs[::-1]
        )
        sums = np.zeros((1 + len(SUM_COLUMNS), len(smaller)))
        for pair_idx, probe_idx in iter_range_batches(
            self.starts[smaller], self.sizes[smaller]
        ):
            hits, cell_idx = self.find(larger[pair_idx], self.members[probe_idx])
            if len(hits):
                pair_idx = pair_idx[hits]
                x = self._numbers[probe_idx[hits]]
                y = self._numbers[cell_idx]
                terms, bins = (None, x, y, x * x, y * y, x * y), pair_idx - pair_idx[0]
                sums[:, pair_idx[0] : pair_idx[-1] + 1] = [
                    np.bincount(bins, term) for term in terms
                ]
        return sums


def iter_range_batches(
    starts: np.ndarray, lengths: np.ndarray, costs: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into batches of (range indices, positions) without splitting any range.

    Batch size is bounded by the cumulative ``costs`` of the ranges, which default to ``lengths``.
    """
    batch_ids = np.cumsum(lengths if costs is None else costs) // _LOOKUPS
    for batch in np.split(
        np.arange(len(starts)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        n = lengths[batch]
        yield np.repeat(batch, n), np.arange(n.sum()) + np.repeat(
            starts[batch] + n - np.cumsum(n), n
        )
