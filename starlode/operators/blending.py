"""Linear blending of the ALS, user-based and item-based predictors with learnt weights."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from starlode.functions.ratings import FIVE_STAR_SCALE, RatingScale
from starlode.operators.als import AlsTrainer
from starlode.operators.evaluation import accuracy, join_ground_truth
from starlode.operators.neighborhood import predict_with_all_models
from starlode.operators.ratings import RATING_KEYS, get_prediction_targets
from starlode.operators.regression import ridge_by_key
from starlode.scratch import materialize
from starlode.session import run_concurrently, create_local_df

PREDICTORS = ("als", "user_cf", "item_cf", "item_cf_listed_pairs")

# Just enough regularisation to keep the regression solvable when two predictors are collinear.
_REG_PARAM = 0.001


def evaluate_blend(
    training: DataFrame,
    holdout: DataFrame,
    listed_pairs: DataFrame,
    validation_fraction: float = 0.05,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Return ``predictor, weight, n_scored, rmse`` on the holdout for each predictor and ``blend``.

    The blend is a weighted sum of the centred predictions, clamped to the scale. Its weights are
    fitted on a validation split of ``training`` that the predictors are not trained on, so no
    holdout rating leaks into them. If the split is empty, the weights are equal. The predictors are
    then refitted on the full training set.
    """
    spark = training.sparkSession
    is_validation = (
        pmod(xxhash64(lit("validation"), *RATING_KEYS), 10_000)
        < validation_fraction * 10_000
    )
    validation = training.where(is_validation)

    def fit_predict(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
        targets = materialize(get_prediction_targets(eval_df))
        return materialize(_predict_with_all(train_df, targets, listed_pairs, scale))

    validation_predictions, holdout_predictions = run_concurrently(
        spark,
        partial(fit_predict, training.where(~is_validation), validation),
        partial(fit_predict, training, holdout),
    )
    examples = join_ground_truth(validation_predictions, validation).withColumn(
        "target", scale.center()
    )
    ridge_fit = ridge_by_key(examples, [], len(PREDICTORS), _REG_PARAM).first()
    weights = (
        ridge_fit.solution if ridge_fit else [1 / len(PREDICTORS)] * len(PREDICTORS)
    )

    centered = [col("features")[i] for i in range(len(PREDICTORS))]
    blend = sum(weight * value for weight, value in zip(weights, centered))
    wide_df = join_ground_truth(holdout_predictions, holdout).select(
        "rating",
        *(
            (value + scale.midpoint).alias(name)
            for name, value in zip(PREDICTORS, centered)
        ),
        scale.clamp(blend + scale.midpoint).alias("blend"),
    )
    names = [*PREDICTORS, "blend"]
    weights_df = create_local_df(
        spark,
        "predictor string, weight double",
        predictor=names,
        weight=[*weights, None],
    )
    long_df = wide_df.unpivot("rating", names, "predictor", "prediction")
    metrics = accuracy(long_df, "predictor", groups=weights_df.select("predictor"))
    return weights_df.join(metrics, "predictor").select(
        "predictor", "weight", "n_scored", "rmse"
    )


def _predict_with_all(
    training: DataFrame, targets: DataFrame, listed_pairs: DataFrame, scale: RatingScale
) -> DataFrame:
    """Return ``user_id, item_id, features``, with the centred predictions in ``PREDICTORS`` order."""
    als_predictions, cf_predictions = run_concurrently(
        training.sparkSession,
        lambda: AlsTrainer(training, scale).fit().predict_with_fallback(targets),
        lambda: predict_with_all_models(training, targets, listed_pairs, scale),
    )
    centered_dfs = (
        predictions.select(*RATING_KEYS, scale.center("prediction").alias(name))
        for name, predictions in {"als": als_predictions, **cf_predictions}.items()
    )
    joined = reduce(lambda left, right: left.join(right, RATING_KEYS), centered_dfs)
    return joined.select(*RATING_KEYS, array(*PREDICTORS).alias("features"))
