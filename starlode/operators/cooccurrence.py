"""Pairwise sums and correlations over the members that two sets share."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from starlode.functions.correlation import (
    WEIGHT_DECIMALS,
    pearson_terms,
    pearson_weight,
)
from starlode.functions.ratings import MeanMode
from starlode.operators.pairs import PAIR_COLUMNS
from starlode.operators.ranking import top_per_key
from starlode.operators.sets import SetFamily
from starlode.operators.skew import tiled_self_join
from starlode.scratch import materialize


def correlations(family: SetFamily, **mean_modes: MeanMode) -> DataFrame:
    """Compute Pearson correlations for all pairs of sets that share at least two members.

    Returns ``id_a, id_b, n_common`` and one weight column per keyword in ``mean_modes``.
    """
    sums = sum_over_shared_members(family, pearson_terms("value_a", "value_b"))
    weight_cols = (
        F.round(pearson_weight(mode), WEIGHT_DECIMALS).alias(name)
        for name, mode in mean_modes.items()
    )
    return sums.select(*PAIR_COLUMNS, "n_common", *weight_cols)


def correlate_pairs(
    family: SetFamily, pairs: DataFrame, mean_mode: MeanMode
) -> DataFrame:
    """Return ``id_a, id_b, n_common, weight`` for the distinct ``pairs``, dropping zero weights."""
    terms = pearson_terms("value_a", "value_b")
    sum_cols = (expr(f"sum({term}) AS {name}") for name, term in terms.items())
    pair_sums = (
        family.shared_cells(pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(*sum_cols)
        .where("n_common > 1")
    )
    weighted = pair_sums.select(
        *PAIR_COLUMNS, "n_common", pearson_weight(mean_mode).alias("weight")
    )
    return weighted.where("weight != 0")


def sum_over_shared_members(
    family: SetFamily,
    terms: Mapping[str, str],
    *,
    carry: Sequence[str] = (),
    touching: DataFrame | None = None,
) -> DataFrame:
    """For every pair of sets that share at least two members, sum ``terms`` over those members.

    ``terms`` are SQL expressions over ``value_a`` and ``value_b``. ``carry`` names owner statistics
    to pass through as ``*_a`` and ``*_b``. If ``touching`` is given, only pairs that include one of
    its ``owner`` values are returned.

    A set's *top* is its most frequent member. At most one shared member can be the top of both
    sets, so the self-join skips a common top: the pair still matches on another member, and the
    top's term is added after aggregation. The hottest join key, which would generate the most
    pairs, is the top of every set that contains it and so is excluded from the join entirely.
    """
    matches = tiled_self_join(
        materialize(_cells_with_top_member(family, carry, touching)),
        "member",
        left="NOT is_top",
        either=None if touching is None else "touched",
        largest=family.members.largest,
    ).where("is_top_b OR owner_a < owner_b")

    def canonical_expr(name: str, side: str) -> str:
        other_side = "b" if side == "a" else "a"
        return f"if(owner_a < owner_b, {name}_{side}, {name}_{other_side})"

    carry_cols = [f"{name}_{side}" for name in carry for side in "ab"]
    canonical_pairs = matches.selectExpr(
        *(f"{canonical_expr('owner', side)} AS id_{side}" for side in "ab"),
        *(
            f"{canonical_expr(name, side)} AS {name}_{side}"
            for name in ("value", *carry)
            for side in "ab"
        ),
        "top_a = top_b AS same_top",
        *(
            f"if(top_a = top_b, {canonical_expr('top_value', side)}, NULL) AS top_value_{side}"
            for side in "ab"
        ),
    )
    partial_sums = (
        canonical_pairs.groupBy(
            *PAIR_COLUMNS, *carry_cols, "same_top", "top_value_a", "top_value_b"
        )
        .agg(
            count("*").alias("n_joined"),
            *(
                expr(f"coalesce(sum({term}), 0) AS {name}")
                for name, term in terms.items()
            ),
        )
        .where("n_joined > 1 OR same_top")
        .withColumnsRenamed({"top_value_a": "value_a", "top_value_b": "value_b"})
    )
    total_exprs = (
        f"{name} + coalesce(if(same_top, {term}, NULL), 0) AS {name}"
        for name, term in terms.items()
    )
    return partial_sums.selectExpr(*PAIR_COLUMNS, *carry_cols, *total_exprs)


def _cells_with_top_member(
    family: SetFamily, carry: Sequence[str], touching: DataFrame | None
) -> DataFrame:
    """Return the cells whose member is in multiple sets, with each set's ``top`` member and its value."""
    owner_stats, member_stats = family.both_axes()
    cells = family.cells
    if "value" not in cells.columns:
        cells = cells.withColumn("value", lit(True))
    cells = member_stats.attach(cells, "size AS popularity").where("popularity > 1")
    top_members = top_per_key(cells, ["owner"], [desc("popularity"), desc("member")], 1)
    top_members = top_members.selectExpr("owner", "member AS top", "value AS top_value")
    if carry:
        top_members = top_members.join(
            owner_stats.table.select("owner", *carry), "owner"
        )
    if touching is not None:
        flags = touching.selectExpr("owner", "true AS touched")
        top_members = top_members.join(flags, "owner", "left").fillna(
            {"touched": False}
        )
    return owner_stats.join(cells.drop("popularity"), top_members).selectExpr(
        "*", "member = top AS is_top"
    )
