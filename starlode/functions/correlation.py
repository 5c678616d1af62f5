"""Pearson correlation weights computed from six additive sums.

The sums can be partially aggregated before a shuffle and are exact for integer ratings. A weight
that is mathematically zero is therefore exactly zero, and results do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint

from starlode.functions.ratings import MeanMode

WEIGHT_DECIMALS = 9


def pearson_terms(x: str, y: str, suffix: str = "") -> dict[str, str]:
    """Return SQL for one co-rating's contribution to each sum; null if either rating is null."""
    x, y = f"double({x})", f"double({y})"
    terms = {
        "n_common": "1L",
        "sum_x": x,
        "sum_y": y,
        "sum_xx": f"{x} * {x}",
        "sum_yy": f"{y} * {y}",
        "sum_xy": f"{x} * {y}",
    }
    both_not_null = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return {
        name + suffix: f"if({both_not_null}, {term}, NULL)"
        for name, term in terms.items()
    }


def pearson_weight(mean_mode: MeanMode, suffix: str = "") -> Column:
    """Compute the correlation from the sums of :func:`pearson_terms`, or 0 if it is undefined."""
    n, x, y, xx, yy, xy = pearson_terms("x", "y", suffix)

    def co_moment(a: str, b: str, ab: str) -> str:
        if mean_mode is MeanMode.EXACT:
            return f"({n} * {ab} - {a} * {b})"
        mean_a = f"bigint(try_divide({a}, {n}))"
        mean_b = f"bigint(try_divide({b}, {n}))"
        return f"({ab} - {mean_a} * {b} - {mean_b} * {a} + double({n}) * {mean_a} * {mean_b})"

    denominator = f"sqrt(greatest({co_moment(x, x, xx)} * {co_moment(y, y, yy)}, 0D))"
    return expr(f"coalesce(try_divide({co_moment(x, y, xy)}, {denominator}), 0D)")


def neighbour_rank_key(weight_col: str = "weight") -> Column:
    """Return the neighbour sort key: the weight, rounded so float error cannot break ties."""
    return rint(col(weight_col) * 10**WEIGHT_DECIMALS)
