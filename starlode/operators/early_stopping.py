"""Top-k neighbour search with early stopping.

Weights never exceed 1, and ties are broken by the smaller id. So if a target scans the holders
(owners) of its member in ascending id order, its result is final as soon as ``k`` of them have
weight 1. Such weights are common among users who share only a few popular items, so scanning a few
hundred holders is enough, even when there are millions.

Holders are numbered once and split into pages. Each iteration at least doubles the pages scanned.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starlode.functions.correlation import WEIGHT_DECIMALS, neighbour_rank_key
from starlode.functions.ratings import MeanMode
from starlode.operators.cooccurrence import correlate_pairs
from starlode.operators.pairs import PAIR_COLUMNS
from starlode.operators.ranking import number_rows_per_key, top_per_key
from starlode.operators.sets import SetFamily, filter_by_keys
from starlode.operators.sizing import spread
from starlode.operators.skew import skew_join
from starlode.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_with_cleanup,
    release,
)

_TARGET_COLUMNS = ["owner", "member"]
_CANDIDATE_COLUMNS = [*_TARGET_COLUMNS, "neighbor", "value"]


def page_size(k: int) -> int:
    """Return the minimum number of holders that a target scans per iteration."""
    return 16 * (k + 1)


def meet_in_order(
    family: SetFamily, targets: DataFrame, k: int, means: MeanMode
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``k`` candidates per resolved target and those targets, both materialized.

    ``targets`` has ``owner, member, n_holders, patience``. A target still unresolved after scanning
    ``patience`` holders is dropped, so if the caller's fallback costs twice that many, the overhead
    is at most 50%.
    """
    size = page_size(k)
    pending, n_pending = materialize_with_count(
        targets.selectExpr(
            *_TARGET_COLUMNS, "n_holders", f"ceil(patience / {size}) AS n_pages"
        )
    )
    holders = materialize_with_cleanup(
        targets.sparkSession, partial(_paginate_holders, family.cells, pending, size)
    )

    results = []
    resolved = []
    carryover = []
    intermediates = [pending, holders]
    pages_scanned = 0
    while not results or n_pending:
        # Each iteration scans all cells anyway, so it can afford to score as many pairs as cells.
        batch_pages = max(
            1, pages_scanned, family.owners.n_rows // (size * max(n_pending, 1))
        )
        batch = _join_holder_pages(
            pending, holders, range(pages_scanned, pages_scanned + batch_pages)
        )
        pages_scanned += batch_pages

        weights = correlate_pairs(family, batch.select(*PAIR_COLUMNS).distinct(), means)
        scored = batch.join(weights, PAIR_COLUMNS).select(*_CANDIDATE_COLUMNS, "weight")
        combined = reduce(DataFrame.unionByName, carryover, scored)
        order_by = [neighbour_rank_key().desc(), "neighbor"]
        top_k = materialize(
            top_per_key(combined, _TARGET_COLUMNS, order_by, k, rank="rank")
        )
        release(batch)

        kth_at_max = top_k.where(f"rank = {k}").where(
            neighbour_rank_key() >= 10**WEIGHT_DECIMALS
        )
        is_fully_scanned = f"least(n_pages, {pages_scanned}L) * {size} >= n_holders"
        is_pending = f"NOT is_settled AND n_pages > {pages_scanned}"
        status_df, metrics = materialize_with_metrics(
            pending.join(
                kth_at_max.select(*_TARGET_COLUMNS, "rank"), _TARGET_COLUMNS, "left"
            )
            .withColumn("is_settled", expr(f"rank IS NOT NULL OR {is_fully_scanned}"))
            .drop("rank"),
            n_waiting=f"count_if({is_pending})",
        )
        pending = status_df.where(is_pending).drop("is_settled")
        n_pending = metrics["n_waiting"]
        resolved.append(status_df.where("is_settled").select(*_TARGET_COLUMNS))
        results.append(
            top_k.join(resolved[-1], _TARGET_COLUMNS, "left_semi").select(
                *_CANDIDATE_COLUMNS
            )
        )
        carryover = [top_k.drop("rank").join(pending, _TARGET_COLUMNS, "left_semi")]
        intermediates += [top_k, status_df]

    candidates, resolved_targets = (
        materialize(reduce(DataFrame.union, dfs)) for dfs in (results, resolved)
    )
    release(*intermediates)
    return candidates, resolved_targets


def _paginate_holders(cells: DataFrame, targets: DataFrame, size: int) -> DataFrame:
    """Return ``member, neighbor, value, page`` for the holders of the targets' members."""
    holders = filter_by_keys(cells, targets, "member").withColumnRenamed(
        "owner", "neighbor"
    )
    numbered = number_rows_per_key(holders, "member", "neighbor", "place")
    return numbered.selectExpr(*holders.columns, f"place div {size} AS page")


def _join_holder_pages(
    pending: DataFrame, holders: DataFrame, pages: range
) -> DataFrame:
    """Join each target to the holders on ``pages``, up to its page limit, and materialize."""
    page_expr = (
        f"explode(sequence({pages.start}L, least({pages.stop}L, n_pages) - 1)) AS page"
    )
    target_pages = spread(
        pending.selectExpr(*_TARGET_COLUMNS, page_expr), *_TARGET_COLUMNS, "page"
    )
    holder_pages = holders.where(f"page >= {pages.start} AND page < {pages.stop}")
    joined = skew_join(target_pages, holder_pages, ["member", "page"]).where(
        "owner != neighbor"
    )
    pair_exprs = "least(owner, neighbor) AS id_a", "greatest(owner, neighbor) AS id_b"
    return materialize(joined.selectExpr(*_CANDIDATE_COLUMNS, *pair_exprs))
