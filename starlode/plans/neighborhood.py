"""Queries for user-based and item-based collaborative filtering."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlode.functions.ratings import MeanMode
from starlode.jobs import prediction
from starlode.operators.cooccurrence import correlations
from starlode.operators.evaluation import accuracy, error_histogram, join_ground_truth
from starlode.operators.neighborhood import (
    ItemBasedModel,
    NeighborhoodModel,
    UserBasedModel,
    predict_user_mean,
    predict_with_all_models,
)
from starlode.operators.ratings import (
    RATING_KEYS,
    complete,
    get_prediction_targets,
    build_training_set,
)
from starlode.plans.ratings import load_training
from starlode.scratch import new_scratch_path
from starlode.session import create_local_df
from starlode.sources.exports import (
    export_all,
    holdout_files,
    listed_pair_files,
    rating_files,
)
from starlode.sources.tables import load_table, load_tables

NEIGHBOR_COUNTS = (1, 2, 3, 5, 10, 20)


def predict_ratings_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based job that predicts holdout ratings from the three most correlated users."""
    inputs = export_all(spark, data_dir, rating_files, holdout_files)
    return prediction.predict_from_users(
        spark, *inputs, new_scratch_path(spark, "predicted")
    ).predictions


def predict_ratings_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based job that predicts holdout ratings from the three most correlated items."""
    inputs = export_all(spark, data_dir, rating_files, holdout_files)
    return prediction.predict_from_items(
        spark, *inputs, new_scratch_path(spark, "predicted")
    ).predictions


def predict_ratings_item_cf_listed_pairs(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the file-based item CF job with neighbours restricted to the listed pairs."""
    inputs = export_all(spark, data_dir, rating_files, listed_pair_files, holdout_files)
    result = prediction.predict_from_listed_items(
        spark, *inputs, new_scratch_path(spark, "predicted")
    )
    return result.predictions


def similar_items_then_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two jobs: write similar item pairs to a file, then predict ratings from it."""
    inputs = export_all(spark, data_dir, rating_files, holdout_files)
    outputs = new_scratch_path(spark, "pairs"), new_scratch_path(spark, "predicted")
    return prediction.predict_from_similar_items(spark, *inputs, *outputs).predictions


def predict_ratings_user_cf_exact_means(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Predict holdout ratings with the user-based model, using exact means."""
    model = UserBasedModel(load_training(spark, data_dir), MeanMode.EXACT)
    return model.predict(_load_targets(spark, data_dir))


def predict_ratings_item_cf_exact_means(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Predict holdout ratings with the item-based model, using exact means."""
    model = ItemBasedModel(load_training(spark, data_dir), MeanMode.EXACT)
    return model.predict(_load_targets(spark, data_dir))


def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each user pair with at least two co-rated items."""
    return _weights(UserBasedModel(load_training(spark, data_dir)))


def item_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each item pair with at least two common raters."""
    return _weights(ItemBasedModel(load_training(spark, data_dir)))


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbouring users that contribute to each user-based prediction."""
    return _explain_neighbors(
        UserBasedModel(load_training(spark, data_dir)), _load_targets(spark, data_dir)
    )


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's rated items that contribute to each item-based prediction."""
    return _explain_neighbors(
        ItemBasedModel(load_training(spark, data_dir)), _load_targets(spark, data_dir)
    )


def baseline_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error histogram of the user-mean baseline, which every predictor should beat."""
    holdout = complete(load_table(spark, data_dir, "holdout"))
    return error_histogram(predict_user_mean(load_training(spark, data_dir), holdout))


def compare_predictor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE and error bands of the three neighbourhood predictors."""
    holdout, pairs = load_tables(spark, data_dir, "holdout", "listed_pairs")
    results = predict_with_all_models(
        load_training(spark, data_dir), get_prediction_targets(holdout), pairs
    )
    reports = (
        accuracy(join_ground_truth(predictions, holdout)).select(
            lit(name).alias("predictor"), "*"
        )
        for name, predictions in results.items()
    )
    return reduce(DataFrame.unionByName, reports)


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the item-based model for several neighbourhood sizes."""
    holdout = load_table(spark, data_dir, "holdout")
    model = ItemBasedModel(load_training(spark, data_dir))
    scored = join_ground_truth(
        model.predict_for_each_k(get_prediction_targets(holdout), NEIGHBOR_COUNTS),
        holdout,
    )
    metrics = accuracy(
        scored, "k", groups=create_local_df(spark, "k int", k=NEIGHBOR_COUNTS)
    )
    return metrics.select("k", "n_scored", "rmse")


def recommend_items_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unrated items per user, based on similarity to items they rated."""
    return ItemBasedModel(
        build_training_set(load_table(spark, data_dir, "ratings"))
    ).recommend(n=10)


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_prediction_targets(load_table(spark, data_dir, "holdout"))


def _weights(model: NeighborhoodModel) -> DataFrame:
    return correlations(
        model.family, weight=MeanMode.EXACT, weight_truncated=MeanMode.TRUNCATED
    )


def _explain_neighbors(model: NeighborhoodModel, targets: DataFrame) -> DataFrame:
    return model.neighbors(targets).selectExpr(
        *RATING_KEYS,
        "neighbor_rank",
        "neighbor_id",
        "weight",
        "n_common",
        f"int(value + {model.scale.midpoint}) AS neighbor_rating",
    )
