"""Exact top-N unrated items per user from a factor model, without scoring all pairs.

Items are clustered by the direction of their factor vector. The highest-norm items in each
direction form a shortlist, and the rest are bucketed into cells by direction and norm. A user's
n-th best shortlist score is their pruning threshold (``floor``). Only cells whose upper bound
reaches the threshold can contain a better item, so only those are scored for the user. The number
of directions is the square root of the item count, and the work per user grows at the same rate.
Shuffle volume does not: users and cells are partitioned into a grid of tiles, and each user is
shuffled once per block of cells, regardless of how many of its cells are scored.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    sqrt,
    xxhash64,
)

from starlode.functions.vectors import dot
from starlode.operators.factorization import FactorModel
from starlode.operators.ranking import top_per_key
from starlode.operators.ratings import RATING_KEYS
from starlode.operators.sizing import spread
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# These cap the shortlist sent to every task at about 66,000 factor vectors, regardless of the
# number of items.
_MAX_DIRECTIONS = 16_384
_SHORTLISTED_PER_DIRECTION = 4
_SHORTEST_SHORTLIST = 2048
_LENGTH_HALVINGS = 12

# Number of extra tied items to keep, in case the user has already rated some of them.
_EXTRA_CANDIDATES = 32

# Number of score matrix entries that a task computes at a time.
_SCORES_PER_STEP = 500_000

# Maximum number of users or items per tile, as a multiple of the join slice size.
_MAX_TILE_SIZE = 256


def recommend(model: FactorModel, rated: DataFrame, n: int = 10) -> DataFrame:
    """Return ``user_id, rec_rank, item_id, score`` for each user's top ``n`` items.

    Pairs in ``rated`` are excluded. Scores are not clamped; ties are broken by ascending item id.
    """
    rank = model.settings.rank
    rated = rated.select(*RATING_KEYS)
    users = model.users.selectExpr("user_id", "features AS taste")
    items = model.items.select("item_id", "features")
    factor_stats = KeyStats.of(items, "features")
    if factor_stats.largest <= n + _EXTRA_CANDIDATES:
        candidates = _search(users, items, rated, factor_stats.n_keys, rank, n)
    else:
        capped_items = materialize(
            top_per_key(items, ["features"], ["item_id"], n + _EXTRA_CANDIDATES)
        )
        candidates = _search(
            users, capped_items, rated, factor_stats.n_keys, rank, n
        ).unionByName(
            _duplicate_item_candidates(users, items, rated, capped_items, factor_stats)
        )
    score = dot("taste", "features", rank) + model.scale.midpoint
    scored = candidates.select(*RATING_KEYS, score.alias("score"))
    top_n = top_per_key(
        scored, ["user_id"], [desc("score"), "item_id"], n, rank="rec_rank"
    )
    return top_n.select("user_id", "rec_rank", "item_id", "score")


def _duplicate_item_candidates(
    users: DataFrame,
    items: DataFrame,
    rated: DataFrame,
    capped_items: DataFrame,
    factor_stats: KeyStats,
) -> DataFrame:
    """Return candidate pairs for items left out of ``capped_items`` as duplicate factors.

    These matter only to users who rated more than ``_EXTRA_CANDIDATES`` of the retained items with
    the same factor vector.
    """
    duplicate_factors = factor_stats.table.where(f"size > {_EXTRA_CANDIDATES}")
    retained_duplicates = materialize(
        capped_items.join(duplicate_factors, "features", "left_semi")
    )
    exhausted = (
        skew_join(rated, retained_duplicates, "item_id")
        .groupBy("user_id", "features")
        .count()
        .where(f"count > {_EXTRA_CANDIDATES}")
        .drop("count")
    )
    overflow_items = items.join(capped_items, "item_id", "left_anti")
    return factor_stats.join(overflow_items, exhausted.join(users, "user_id")).join(
        rated, RATING_KEYS, "left_anti"
    )


def _search(
    users: DataFrame,
    items: DataFrame,
    rated: DataFrame,
    n_items: int,
    rank: int,
    n: int,
) -> DataFrame:
    """Return unrated ``user_id, item_id, taste, features`` rows covering each user's top ``n``."""
    shortlist, remaining_items = _split_items(items, n_items, rank, n)
    shortlist_table = shortlist.toArrow().sort_by("item_id")
    indexed_table = shortlist_table.append_column(
        "slot", pa.array(range(len(shortlist_table)), pa.int32())
    )
    slots = broadcast(users.sparkSession.createDataFrame(indexed_table))

    by_user = rated.join(slots, "item_id").groupBy("user_id")
    rated_slots = by_user.agg(collect_set("slot").alias("own"))
    screened, n_users = materialize_with_count(
        spread(users, "user_id")
        .join(rated_slots, "user_id", "left")
        .select(
            "user_id",
            "taste",
            _screen_shortlist(shortlist_table, rank, n).alias("found"),
        )
        .select("user_id", "taste", "found.*")
    )
    columns = [*RATING_KEYS, "taste", "features"]
    candidate_slots = screened.selectExpr("*", "explode(slots) AS slot")
    shortlist_candidates = candidate_slots.join(slots, "slot").select(*columns)
    tiles = _partition_into_tiles(
        screened.where(col("floor") < math.inf), n_users, remaining_items
    )
    cell_candidates = tiles.mapInArrow(_scan(rank), shortlist_candidates.schema)
    return shortlist_candidates.unionByName(
        cell_candidates.join(rated, RATING_KEYS, "left_anti")
    )


def _partition_into_tiles(
    users: DataFrame, n_users: int, items: DataFrame
) -> DataFrame:
    """Create one partition per cell block and user bucket, holding items by cell, then users.

    The grid is roughly square, and just large enough to use all cores and fit each block in task
    memory. Each slice of a large cell is treated as a separate cell.
    """
    cell_stats = KeyStats.of(items, "cell")
    n_cores = users.sparkSession.sparkContext.defaultParallelism

    def get_partition_count(n_rows: int, parallelism: float) -> int:
        n_slices = max(n_rows, 1) / cell_stats.slice_rows
        return math.ceil(max(n_slices / _MAX_TILE_SIZE, min(n_slices, parallelism)))

    n_blocks = get_partition_count(cell_stats.n_rows, math.isqrt(n_cores))
    n_user_buckets = get_partition_count(n_users, n_cores / n_blocks)
    tiled_items = cell_stats.sliced(items).selectExpr(
        "item_id",
        "features",
        "xxhash64(cell, slice) AS cell",
        f"pmod(xxhash64(cell, slice), {n_blocks}) AS block",
        f"explode(sequence(0L, {n_user_buckets - 1})) AS share",
    )
    tiled_users = users.selectExpr(
        "user_id",
        "taste AS features",
        "floor",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
        f"pmod(xxhash64(user_id), {n_user_buckets}) AS share",
    )
    return (
        tiled_items.unionByName(tiled_users, allowMissingColumns=True)
        .repartitionById(
            n_blocks * n_user_buckets, expr(f"int(block * {n_user_buckets} + share)")
        )
        .drop("block", "share")
        .sortWithinPartitions(asc_nulls_last("cell"))
    )


def _split_items(
    items: DataFrame, n_items: int, rank: int, n: int
) -> tuple[DataFrame, DataFrame]:
    """Split items into the shortlist and the remaining items, each assigned to a ``cell``.

    Each norm bucket holds half as many items as the one below, so the most frequently searched
    cells are the smallest. The lowest ids are also shortlisted because they win the tie-break for
    users with a zero factor vector.
    """
    n_directions = max(1, min(_MAX_DIRECTIONS, math.isqrt(n_items)))
    sample = items.orderBy(xxhash64("item_id")).limit(n_directions).toArrow()
    percentiles = ", ".join(str(1 - 0.5**i) for i in range(1, _LENGTH_HALVINGS + 1))
    clustered, metrics = materialize_with_metrics(
        items.withColumn(
            "direction", _nearest_direction(_to_matrix(sample["features"], rank))
        ).withColumn("length", sqrt(dot("features", "features", rank))),
        edges=f"percentile_approx(length, array({percentiles}))",
    )
    per_direction = max(_SHORTLISTED_PER_DIRECTION, _SHORTEST_SHORTLIST // n_directions)
    top_by_norm = top_per_key(
        clustered, ["direction"], [desc("length"), "item_id"], per_direction
    )
    lowest_ids = clustered.orderBy("item_id").limit(n + _EXTRA_CANDIDATES)
    shortlist = materialize(
        top_by_norm.unionByName(lowest_ids).select(*items.columns).distinct()
    )
    norm_bucket_sql = "".join(
        f" + int(length > {edge}D)" for edge in metrics["edges"] or ()
    )
    remaining_items = clustered.join(
        broadcast(shortlist), "item_id", "left_anti"
    ).selectExpr(
        *items.columns, f"direction * {_LENGTH_HALVINGS + 1}{norm_bucket_sql} AS cell"
    )
    return shortlist, remaining_items


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        vectors.combine_chunks().flatten().to_numpy().astype(float).reshape(-1, width)
    )


def _nearest_direction(sample: np.ndarray) -> Column:
    directions = sample / np.maximum(
        np.linalg.norm(sample, axis=1, keepdims=True), 1e-30
    )

    @arrow_udf("int")
    def find_nearest(features: pa.Array) -> pa.Array:
        vectors = features.flatten().to_numpy().reshape(len(features), -1)
        chunks = np.array_split(
            vectors, 1 + len(vectors) * len(directions) // _SCORES_PER_STEP
        )
        nearest_indices = [(chunk @ directions.T).argmax(axis=1) for chunk in chunks]
        return pa.array(np.concatenate(nearest_indices), pa.int32())

    return find_nearest("features")


def _screen_shortlist(shortlist: pa.Table, rank: int, n: int) -> Column:
    """Compute each user's candidate shortlist ``slots`` and the score ``floor`` for other items."""
    item_factors = _to_matrix(shortlist["features"], rank)
    max_item_norm = np.linalg.norm(item_factors, axis=1).max(initial=0)
    chunk_size = 1 + _SCORES_PER_STEP // max(1, len(item_factors))

    def to_index_lists(mask: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))

    def screen_chunk(user_features: pa.Array, rated_slots: pa.Array) -> pa.Array:
        user_factors = (
            user_features.flatten().to_numpy().reshape(-1, rank).astype(float)
        )
        scores = user_factors @ item_factors.T
        user_idx = np.repeat(
            np.arange(len(user_factors)),
            rated_slots.value_lengths().fill_null(0).to_numpy(),
        )
        scores[user_idx, rated_slots.flatten().to_numpy()] = -np.inf
        nth_best = np.full(len(user_factors), -np.inf)
        if len(item_factors) >= n:
            nth_best = np.partition(scores, -n, axis=1)[:, -n]
        user_norms = np.linalg.norm(user_factors, axis=1)
        # Allow for floating-point error, since Spark sums the same products in a different order.
        thresholds = nth_best - 1e-12 * user_norms * max_item_norm
        is_candidate = (scores >= thresholds[:, None]) & np.isfinite(scores)
        # A zero vector scores all items equally, so the lowest ids (the first slots) rank highest.
        is_resolved = (user_norms == 0) & (
            is_candidate[:, : n + _EXTRA_CANDIDATES].sum(axis=1) >= n
        )
        is_candidate[is_resolved, n + _EXTRA_CANDIDATES :] = False
        thresholds[is_resolved] = np.inf
        return pa.StructArray.from_arrays(
            [thresholds, to_index_lists(is_candidate)], ["floor", "slots"]
        )

    @arrow_udf("floor double, slots array<int>")
    def screen_batch(user_features: pa.Array, rated_slots: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(user_features), chunk_size)
        )
        return pa.concat_arrays(
            [screen_chunk(user_features[chunk], rated_slots[chunk]) for chunk in chunks]
        )

    return screen_batch("taste", "own")


def _scan(rank: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that finds the pairs in a tile scoring at least ``floor``.

    It yields ``user_id, item_id, taste, features``. Scores in a cell are bounded above by both the
    highest-scoring corner of its bounding box and the product of the vector norms.
    """

    def extract_factors(batch: pa.RecordBatch) -> np.ndarray:
        return batch["features"].flatten().to_numpy().astype(float).reshape(-1, rank)

    def build_search(
        items: pa.RecordBatch,
    ) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        item_factors = extract_factors(items)
        _, cell_starts, cell_sizes = np.unique(
            items["cell"], return_index=True, return_counts=True
        )
        bounding_boxes = np.hstack(
            [op.reduceat(item_factors, cell_starts) for op in (np.maximum, np.minimum)]
        )
        max_norms = np.maximum.reduceat(
            np.linalg.norm(item_factors, axis=1), cell_starts
        )
        chunk_size = 1 + _SCORES_PER_STEP // len(bounding_boxes)

        def search_chunk(users: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            user_factors = extract_factors(users)
            thresholds = users["floor"].to_numpy()
            upper_bounds = np.minimum(
                np.hstack([np.maximum(user_factors, 0), np.minimum(user_factors, 0)])
                @ bounding_boxes.T,
                np.outer(np.linalg.norm(user_factors, axis=1), max_norms),
            )
            user_cell_pairs = np.argwhere(upper_bounds >= thresholds[:, None])
            batch_ids = (
                cell_sizes[user_cell_pairs[:, 1]].cumsum() * rank // _SCORES_PER_STEP
            )
            for pair_batch in np.split(
                user_cell_pairs, np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                counts = cell_sizes[pair_batch[:, 1]]
                offsets = cell_starts[pair_batch[:, 1]] - counts.cumsum() + counts
                user_idx = pair_batch[:, 0].repeat(counts)
                item_idx = offsets.repeat(counts) + np.arange(len(user_idx))
                mask = (
                    np.einsum(
                        "ij,ij->i", user_factors[user_idx], item_factors[item_idx]
                    )
                    >= thresholds[user_idx]
                )
                user_rows = users.take(user_idx[mask])
                item_rows = items.take(item_idx[mask])
                yield pa.record_batch(
                    [
                        user_rows["user_id"],
                        item_rows["item_id"],
                        user_rows["features"],
                        item_rows["features"],
                    ],
                    ["user_id", "item_id", "taste", "features"],
                )

        def search(users: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(users), chunk_size):
                yield from search_chunk(users.slice(start, chunk_size))

        return search

    def scan_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_batches, search = [], None
        for batch in batches:
            n_items = len(batch) - batch["cell"].null_count
            if n_items:
                item_batches.append(batch.slice(0, n_items))
            if item_batches and n_items < len(batch):
                search = search or build_search(pa.concat_batches(item_batches))
                yield from search(batch.slice(n_items))

    return scan_tile
