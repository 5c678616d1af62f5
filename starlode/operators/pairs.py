"""Operations on DataFrames of unordered pairs with columns ``id_a`` and ``id_b``."""

from pyspark.sql import DataFrame

from starlode.operators.skew import skew_join

PAIR_COLUMNS = ["id_a", "id_b"]


def normalized(
    pairs: DataFrame, left_col: str = "id_a", right_col: str = "id_b"
) -> DataFrame:
    """Order each pair as ``id_a < id_b``, dropping self-pairs and null ids but keeping duplicates."""
    return pairs.where(f"{left_col} != {right_col}").selectExpr(
        f"least({left_col}, {right_col}) AS id_a",
        f"greatest({left_col}, {right_col}) AS id_b",
    )


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each pair in both directions under the given column names, keeping other columns."""
    other_cols = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    return pairs.selectExpr(
        f"stack(2, id_a, id_b, id_b, id_a) AS ({source_col}, {target_col})", *other_cols
    )


def flag_touched(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Add a ``touched`` flag that is true if either id is among the distinct ``owner`` values."""
    flagged = pairs
    for side in "ab":
        flags = owners.selectExpr(f"owner AS id_{side}", f"true AS touched_{side}")
        flagged = skew_join(flagged, flags, f"id_{side}", "left")
    return flagged.selectExpr(
        *pairs.columns, "coalesce(touched_a, touched_b, false) AS touched"
    )
