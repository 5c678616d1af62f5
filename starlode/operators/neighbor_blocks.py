"""Block-partitioned neighbour search that avoids shuffling or materializing candidate rows.

Sets are hash-partitioned by owner into blocks, forming each block's *resident* sets. A target
owner's set is sent as a *probe* to every block that contains the target member, once per block for
all of its targets. Each block generates candidates with the cheaper of two exact strategies, direct
(via the member's holders) or indirect (via the probe set's own members), and scores them locally.
A target with explicit candidates probes only the blocks that contain them.

Targets that are too expensive to search, or that involve a set too large for a block, fall back to
:mod:`starlode.operators.neighbor_search` and its optimizations.

This module is pickled by value so that its tasks can run on executors without this package.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull

from starlode.functions.arrays import to_list_array, numbered
from starlode.functions.correlation import pearson_weight, neighbour_rank_key
from starlode.functions.ratings import MeanMode
from starlode.operators.bundles import (
    BUNDLE_ARROW_SCHEMA,
    BUNDLE_DDL,
    LARGEST_BLOCK,
    choose_block_ids,
    make_bundle_row,
    pack_bundles,
    opened,
    runs,
)
from starlode.operators.early_stopping import page_size
from starlode.operators.pair_weights import SUM_COLUMNS, SetArrays, iter_range_batches
from starlode.operators.ranking import top_per_key
from starlode.operators.sets import SetFamily
from starlode.operators.skew import slice_rows
from starlode.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

register_pickle_by_value(sys.modules[__name__])

_TARGET_COLUMNS = ["owner", "member"]

# Partitioning all sets is only worthwhile with at least one target per this many cells.
_CELLS_PER_TARGET = 256

# A block's total budget for expensive searches, in steps per resident cell.
_STEPS_PER_CELL = 8

# Probe sets are processed in batches of this many bytes, or half the resident size if larger.
_PARTY_BYTES = 8 << 20

_ROUTED_BUNDLE_SCHEMA = BUNDLE_ARROW_SCHEMA.append(pa.field("is_resident", pa.bool_()))


def top_neighbors_by_block(
    family: SetFamily, targets: DataFrame, k: int, means: MeanMode
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the top ``k`` neighbours of each resolved target, and the unresolved targets.

    The neighbour columns are ``owner, member, neighbor, value, n_common, weight, neighbor_rank``.
    Either result may be ``None`` instead of an empty DataFrame. If ``targets`` has a ``neighbor``
    column, its rows are the only candidates.
    """
    spark, cells = targets.sparkSession, family.cells
    sum_exprs = "0L AS n_common", *(f"0D AS {name}" for name in SUM_COLUMNS)
    schema = cells.selectExpr(
        *_TARGET_COLUMNS, "owner AS neighbor", "value", *sum_exprs
    ).schema
    id_columns = [
        name for name in (*_TARGET_COLUMNS, "neighbor") if name in targets.columns
    ]
    cast_columns = (
        col(name).try_cast(schema[name].dataType).alias(name) for name in id_columns
    )
    targets, n_targets = materialize_with_count(targets.select(*cast_columns).dropna())
    if n_targets * _CELLS_PER_TARGET < family.sizes.n_rows:
        return None, targets

    block_ids = choose_block_ids(spark, family.sizes.n_rows + n_targets)
    n_short = max(2 * page_size(k) // len(block_ids), k)

    def score_block(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score_block_candidates(
            [row for batch in bundles for row in batch.to_pylist()], n_short
        )

    scored = (
        pack_bundles(_assign_blocks(family, targets, block_ids), len(block_ids))
        .groupBy("block")
        .applyInArrow(
            lambda bundles: _route_block_sets(bundles, block_ids),
            f"{BUNDLE_DDL}, is_resident boolean",
        )
        .repartition(len(block_ids), "block")
        .groupBy("block")
        .applyInArrow(score_block, schema.simpleString())
        .select(
            *_TARGET_COLUMNS,
            "neighbor",
            "value",
            "n_common",
            pearson_weight(means).alias("weight"),
        )
        .where("weight != 0 OR neighbor IS NULL")
    )
    if (oversized_sets := _find_oversized_sets(family)) is not None:
        oversized_cells = cells.join(oversized_sets, "owner", "left_semi")
        for join_key, excluded in ("owner", oversized_sets), (
            "member",
            oversized_cells,
        ):
            fallback_targets = targets.select(*_TARGET_COLUMNS).join(
                excluded, join_key, "left_semi"
            )
            scored = scored.unionByName(fallback_targets, allowMissingColumns=True)

    # A row with a null neighbour marks its target as unresolved, and sorts first.
    order = [isnotnull("neighbor"), neighbour_rank_key().desc(), "neighbor"]
    top_neighbors, metrics = materialize_with_metrics(
        top_per_key(scored, _TARGET_COLUMNS, order, k, rank="neighbor_rank"),
        n_marks="count_if(neighbor IS NULL)",
    )
    release(targets)
    if not metrics["n_marks"]:
        return top_neighbors, None
    unresolved = materialize(
        top_neighbors.where("neighbor IS NULL AND neighbor_rank = 1").select(
            *_TARGET_COLUMNS
        )
    )
    return top_neighbors.join(unresolved, _TARGET_COLUMNS, "left_anti"), unresolved


def _find_oversized_sets(family: SetFamily) -> DataFrame | None:
    """Return ``owner, size`` for sets too large for a block, or ``None`` if there are none."""
    max_size = LARGEST_BLOCK * slice_rows(family.cells.sparkSession)
    if family.sizes.largest <= max_size:
        return None
    return broadcast(
        family.sizes.table.where(f"size > {max_size}").select("owner", "size")
    )


def _assign_blocks(
    family: SetFamily, targets: DataFrame, block_ids: Sequence[int]
) -> DataFrame:
    """Union cells and targets, and assign each row to its owner's ``block``.

    A target's ``bits`` is a bitmask of the blocks to probe, with one row per ``word`` of 64 blocks.
    """
    cells = family.cells.select(*_TARGET_COLUMNS, "value").dropna()
    if (oversized_sets := _find_oversized_sets(family)) is not None:
        cells = cells.join(oversized_sets, "owner", "left_anti")
    owner_block, neighbor_block = (
        f"int(pmod(xxhash64({name}), {len(block_ids)}))"
        for name in ("owner", "neighbor")
    )
    if "neighbor" in targets.columns:
        probe_rows = targets.selectExpr(
            "*",
            f"{neighbor_block} >> 6 AS word",
            f"1L << ({neighbor_block} & 63) AS bits",
        )
    else:
        member_blocks = cells.groupBy(
            "member", expr(f"{owner_block} >> 6 AS word")
        ).agg(expr(f"bit_or(1L << ({owner_block} & 63)) AS bits"))
        probe_rows = targets.join(member_blocks, "member")
    resident_rows = cells.selectExpr("*", "0 AS word", "0L AS bits")
    rows = resident_rows.unionByName(probe_rows, allowMissingColumns=True)
    return rows.selectExpr(
        "*", f"array({', '.join(map(str, block_ids))})[{owner_block}] AS block"
    )


def _route_block_sets(bundles: pa.Table, block_ids: Sequence[int]) -> pa.Table:
    """Build a block's resident bundle and its outgoing probe bundles with ``wanted`` members."""
    rows = (
        pa.concat_tables(map(opened, bundles.to_pylist()))
        .combine_chunks()
        .to_batches()[0]
    )
    owners = numbered(rows["owner"])
    bits = rows["bits"].to_numpy()
    order = np.argsort(owners, kind="stable")
    cells = order[bits[order] == 0]
    targets = order[bits[order] != 0]
    sizes = np.bincount(owners[cells], minlength=owners.max() + 1)
    first_rows = order[np.flatnonzero(np.diff(owners[order], prepend=-1))]
    sets = pa.table(
        {
            "owner": rows["owner"].take(first_rows),
            "members": to_list_array(rows["member"].take(cells), sizes),
            "values": to_list_array(rows["value"].take(cells), sizes),
        }
    )
    routed_bundles = [
        make_bundle_row(rows["block"][0].as_py(), sets.filter(sizes > 0))
        | {"is_resident": True}
    ]

    targets = targets[sizes[owners[targets]] > 0]
    flags = np.unpackbits(bits[targets].astype("<i8").view(np.uint8), bitorder="little")
    target_idx, destinations = np.divmod(np.flatnonzero(flags), 64)
    destinations += 64 * rows["word"].to_numpy()[targets[target_idx]]
    by_destination = np.argsort(destinations, kind="stable")
    destinations, starts = np.unique(destinations[by_destination], return_index=True)
    for destination, block_targets in zip(
        destinations, np.split(targets[target_idx[by_destination]], starts[1:])
    ):
        probe_owners, target_counts = np.unique(
            owners[block_targets], return_counts=True
        )
        target_members = to_list_array(
            rows["member"].take(block_targets), target_counts
        )
        probe_sets = sets.take(probe_owners).append_column("wanted", target_members)
        if "neighbor" in rows.column_names:
            probe_sets = probe_sets.append_column(
                "named",
                to_list_array(rows["neighbor"].take(block_targets), target_counts),
            )
        routed_bundles.append(
            make_bundle_row(block_ids[destination], probe_sets) | {"is_resident": False}
        )
    return pa.Table.from_pylist(routed_bundles, _ROUTED_BUNDLE_SCHEMA)


def _score_block_candidates(
    bundles: Sequence[dict], n_short: int
) -> Iterator[pa.RecordBatch]:
    """Yield correlation sums for a block's candidates sharing two or more members with their probe.

    Searches of more than ``n_short`` steps count against the block's budget. Each target skipped
    for exceeding it gets a marker row with a null neighbour.
    """
    (resident_sets,) = (opened(bundle) for bundle in bundles if bundle["is_resident"])
    step_budget = _STEPS_PER_CELL * len(
        resident_sets["members"].combine_chunks().flatten()
    )
    probe_bundles = (bundle for bundle in bundles if not bundle["is_resident"])
    batch_bytes = max(_PARTY_BYTES, resident_sets.nbytes // 2)
    for batch in runs(probe_bundles, lambda bundle: bundle["n_bytes"], batch_bytes):
        probe_sets = pa.concat_tables(map(opened, batch))
        probe = _BlockProbe(resident_sets, probe_sets)
        if "named" in probe_sets.column_names:
            yield probe.summed(
                *probe.named(probe_sets["named"].combine_chunks().flatten())
            )
            continue
        is_unresolved = probe.n_steps > n_short
        if (required_steps := probe.n_steps[is_unresolved].sum()) <= step_budget:
            step_budget, is_unresolved[:] = step_budget - required_steps, False
        yield probe.marks(np.flatnonzero(is_unresolved))
        for targets, cells in probe.candidates(~is_unresolved):
            yield probe.summed(targets, cells)


class _BlockProbe:
    """In-memory candidate search for a batch of probe sets against a block's resident sets.

    Resident sets are indexed first. A candidate pairs a target with a resident cell for its member.
    """

    def __init__(self, resident_sets: pa.Table, probe_sets: pa.Table):
        all_sets = pa.concat_tables(
            [resident_sets, probe_sets.select(resident_sets.column_names)]
        )
        self._ids, members, values = (
            column.combine_chunks() for column in all_sets.columns
        )
        target_members = probe_sets["wanted"].combine_chunks()
        values = values.flatten()
        self._wanted_ids = target_members.flatten()
        member_codes = numbered(pa.concat_arrays([members.flatten(), self._wanted_ids]))
        cell_members, self._wanted = np.split(member_codes, [len(values)])
        self._sets = sets = SetArrays(
            members.value_lengths().to_numpy(), cell_members, values
        )
        self._owners = len(
            resident_sets
        ) + target_members.value_parent_indices().to_numpy().astype(np.int64)
        self._identities, self._residents = (
            numbered(self._ids),
            self._ids[: len(resident_sets)],
        )

        n_resident_cells = sets.starts[len(resident_sets)]
        self._by_member = np.argsort(sets.members[:n_resident_cells])
        self._n_holders = np.bincount(
            sets.members[:n_resident_cells], minlength=member_codes.max() + 1
        )
        self._first_holder = np.cumsum(self._n_holders) - self._n_holders

        # A weight needs two shared members, so indirect search can skip the most frequent one.
        holder_counts = self._n_holders[sets.members[n_resident_cells:]]
        starts = sets.starts[len(resident_sets) :] - n_resident_cells
        packed_maxima = np.maximum.reduceat(
            holder_counts << 32 | np.arange(n_resident_cells, len(cell_members)), starts
        )
        probe_idx = self._owners - len(resident_sets)
        indirect_cost = (
            np.add.reduceat(holder_counts, starts) - (packed_maxima >> 32)
        )[probe_idx]
        self._spared = packed_maxima[probe_idx] & 0xFFFFFFFF
        self._takes_detour = (
            indirect_cost + sets.sizes[self._owners] < self._n_holders[self._wanted]
        )
        self.n_steps = np.where(
            self._takes_detour, indirect_cost, self._n_holders[self._wanted]
        )

    def candidates(
        self, target_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidates in bounded batches for the targets selected by ``target_mask``."""
        sets = self._sets
        direct_targets = np.flatnonzero(target_mask & ~self._takes_detour)
        for idx, cells in self._holders(self._wanted[direct_targets]):
            yield direct_targets[idx], cells

        indirect_targets = np.flatnonzero(target_mask & self._takes_detour)
        owners = self._owners[indirect_targets]
        lengths = sets.sizes[owners]
        for idx, probe_cells in iter_range_batches(
            sets.starts[owners], lengths, lengths + self.n_steps[indirect_targets]
        ):
            is_included = probe_cells != self._spared[indirect_targets[idx]]
            targets, holders = indirect_targets[idx][is_included], self._holders(
                sets.members[probe_cells[is_included]]
            )
            pair_keys = [
                targets[member_idx] << 32 | sets.owner_of(cells)
                for member_idx, cells in holders
            ]
            pair_keys = np.unique(np.concatenate(pair_keys))
            matches, cells = sets.find(
                pair_keys & 0xFFFFFFFF, self._wanted[pair_keys >> 32]
            )
            yield pair_keys[matches] >> 32, cells

    def named(self, neighbor_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates among ``neighbor_ids``, which has one id per target."""
        neighbor_codes = numbered(pa.concat_arrays([self._residents, neighbor_ids]))[
            len(self._residents) :
        ]
        targets = np.flatnonzero(neighbor_codes < len(self._residents))
        matches, cells = self._sets.find(neighbor_codes[targets], self._wanted[targets])
        return targets[matches], cells

    def summed(self, targets: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        """Compute sums once per pair and return the candidates with two or more shared members."""
        owners = self._owners[targets]
        neighbors = self._sets.owner_of(cells)
        pair_keys, pair_idx = np.unique(owners << 32 | neighbors, return_inverse=True)
        pairs = np.array([pair_keys >> 32, pair_keys & 0xFFFFFFFF])
        ids_differ = self._identities[pairs[0]] != self._identities[pairs[1]]
        sums = np.zeros((1 + len(SUM_COLUMNS), len(pair_keys)))
        sums[:, ids_differ] = self._sets.sums(pairs[:, ids_differ])
        is_valid = sums[0, pair_idx] > 1
        return self._rows(
            targets[is_valid],
            neighbors[is_valid],
            cells[is_valid],
            sums[:, pair_idx[is_valid]],
        )

    def marks(self, targets: np.ndarray) -> pa.RecordBatch:
        """Return a row with a null neighbour for each target, marking it as unresolved."""
        null_indices = pa.nulls(len(targets), pa.int64())
        return self._rows(
            targets,
            null_indices,
            null_indices,
            np.zeros((1 + len(SUM_COLUMNS), len(targets))),
        )

    def _holders(self, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for idx, positions in iter_range_batches(
            self._first_holder[members], self._n_holders[members]
        ):
            yield idx, self._by_member[positions]

    def _rows(
        self,
        targets: np.ndarray,
        neighbors: Sequence,
        cells: Sequence,
        sums: np.ndarray,
    ) -> pa.RecordBatch:
        columns = {
            "owner": self._ids.take(self._owners[targets]),
            "member": self._wanted_ids.take(targets),
            "neighbor": self._ids.take(neighbors),
            "value": self._sets.values.take(cells),
            "n_common": sums[0].astype(np.int64),
        }
        return pa.record_batch(columns | dict(zip(SUM_COLUMNS, sums[1:])))
