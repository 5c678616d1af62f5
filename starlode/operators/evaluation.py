"""Evaluation metrics for predicted ratings and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starlode.operators.ratings import RATING_KEYS, complete, get_prediction_targets

# Labels for the absolute error bands, in stars.
ERROR_BANDS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")

# Round errors before binning so that floating-point noise cannot push one across a band boundary.
_ERROR_DECIMALS = 6


def join_ground_truth(predictions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Inner-join complete holdout rows to their predictions, keeping duplicates."""
    return (
        complete(holdout).select(*RATING_KEYS, "rating").join(predictions, RATING_KEYS)
    )


def accuracy(
    scored: DataFrame, *group_by: str, groups: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_scored, rmse`` and band counts ``n_err_0`` to ``n_err_4``, overall or per group.

    ``scored`` needs ``rating`` and ``prediction``. Groups in ``groups`` appear even if empty.
    """
    errors = scored.select(*group_by, expr("abs(prediction - rating) AS error"))
    if groups is not None:
        errors = errors.unionByName(groups, allowMissingColumns=True)
    last_band = len(ERROR_BANDS) - 1
    binned = errors.selectExpr("*", f"floor(round(error, {_ERROR_DECIMALS})) AS band")
    return binned.groupBy(*group_by).agg(
        expr("count(error) AS n_scored"),
        expr("sqrt(avg(error * error)) AS rmse"),
        *(
            expr(f"count_if(band = {band}) AS n_err_{band}")
            for band in range(last_band)
        ),
        expr(f"count_if(band >= {last_band}) AS n_err_{last_band}"),
    )


def error_histogram(scored: DataFrame) -> DataFrame:
    """Return ``error_band, n_rows, rmse`` with one row per band, including empty bands."""
    stack_args = ", ".join(
        f"'{label}', n_err_{band}" for band, label in enumerate(ERROR_BANDS)
    )
    return accuracy(scored).selectExpr(
        f"stack({len(ERROR_BANDS)}, {stack_args}) AS (error_band, n_rows)", "rmse"
    )


def hit_rate(
    recommendations: DataFrame, holdout: DataFrame, min_liked_rating: int = 4
) -> DataFrame:
    """Measure how many of the holdout items that users liked were recommended to them.

    Returns one row of ``n_liked, n_hits, hit_rate, mean_reciprocal_rank``. A miss has a reciprocal
    rank of 0.
    """
    liked = get_prediction_targets(holdout.where(col("rating") >= min_liked_rating))
    return liked.join(recommendations, RATING_KEYS, "left").selectExpr(
        "count(*) AS n_liked",
        "count(rec_rank) AS n_hits",
        "try_divide(count(rec_rank), count(*)) AS hit_rate",
        "avg(coalesce(1 / rec_rank, 0D)) AS mean_reciprocal_rank",
    )
