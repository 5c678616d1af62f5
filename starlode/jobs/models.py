"""Factor model lifecycle: training, publishing, scoring, tuning and folding in new users.

A saved model is a table store with ``users`` and ``items`` tables, keyed by their original ids.
Each save publishes a new version without affecting readers of the previous one.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starlode.functions.ratings import RatingScale
from starlode.operators import top_items
from starlode.operators.als import AlsTrainer
from starlode.operators.factorization import AlsSettings, FactorModel
from starlode.operators.ratings import complete, latest, exclude_holdout
from starlode.operators.skew import skew_join
from starlode.scratch import materialize
from starlode.session import run_concurrently
from starlode.sources.store import Change, TableStore, replace, upsert
from starlode.sources.writers import write_table


def build_factor_changes(model: FactorModel) -> dict[str, Change]:
    """Build the changes that overwrite a store's user and item factors with the model's."""
    return {
        "users": replace(model.users, ["user_id"]),
        "items": replace(model.items, ["item_id"]),
    }


def commit_model(store: TableStore, model: FactorModel, **extra_tables: Change) -> None:
    """Commit the model's factors, its settings and any extra tables as a single version."""
    tables = {**build_factor_changes(model), **extra_tables}
    store.commit(tables, settings=asdict(model.settings), scale=asdict(model.scale))


def save_model(model: FactorModel, model_path: str) -> None:
    """Publish a model to ``model_path``."""
    commit_model(TableStore(model.users.sparkSession, model_path), model)


def load_model(spark: SparkSession, model_path: str) -> FactorModel:
    """Load the latest published version of a model."""
    return read_model_from_store(TableStore(spark, model_path))


def read_model_from_store(store: TableStore) -> FactorModel:
    """Read the model from an open table store."""
    users = store.read("users")
    items = store.read("items")
    settings = store.properties["settings"]
    scale = store.properties["scale"]
    return FactorModel(users, items, AlsSettings(**settings), RatingScale(**scale))


def train_model(
    ratings: DataFrame, model_path: str, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit a model to ``user_id, item_id, rating`` rows, publish it and return the saved model."""
    save_model(AlsTrainer(ratings).fit(settings), model_path)
    return load_model(ratings.sparkSession, model_path)


def score_pairs(model_path: str, targets: DataFrame, output_path: str) -> DataFrame:
    """Write a saved model's prediction for every target, including cold-start users and items."""
    model = load_model(targets.sparkSession, model_path)
    return write_table(model.predict_with_fallback(targets), output_path)


def publish_recommendations(
    model_path: str, rated: DataFrame, output_path: str, n: int = 10
) -> DataFrame:
    """Write each user's top ``n`` items from a saved model, excluding the ``rated`` pairs."""
    model = load_model(rated.sparkSession, model_path)
    return write_table(top_items.recommend(model, rated, n), output_path)


def fold_in_new_users(model_path: str, updates: DataFrame) -> DataFrame:
    """Compute, store and return factors for users in ``updates`` who are not yet in the model.

    Existing factors are not modified, so rerunning with the same updates adds no users.
    """
    store = TableStore(updates.sparkSession, model_path)
    model = read_model_from_store(store)
    existing_users = model.users.select("user_id")
    new_user_ratings = skew_join(
        latest(updates, "update_no"), existing_users, "user_id", "left_anti"
    )
    new_factors = materialize(model.solve_users(materialize(new_user_ratings)))
    store.commit({"users": upsert(new_factors, ["user_id"])})
    return new_factors


def run_grid_search(
    ratings: DataFrame, holdout: DataFrame, grid: Sequence[AlsSettings], model_path: str
) -> DataFrame:
    """Fit one model per entry of ``grid``, and publish the one with the lowest holdout RMSE.

    Ties are broken by lower rank, then by stronger regularisation. ``baseline_rmse`` is the RMSE
    of always predicting the midpoint, evaluated on the same rows.
    """
    trainer = AlsTrainer(exclude_holdout(ratings, holdout))
    models = run_concurrently(
        ratings.sparkSession, *(partial(trainer.fit, settings) for settings in grid)
    )
    metrics = (
        model.predict(complete(holdout)).selectExpr(
            f"{trial} AS trial",
            f"{model.settings.rank} AS model_rank",
            f"{model.settings.regularization}D AS reg",
            "count(*) AS n_scored",
            f"sqrt(avg(pow(rating - {model.scale.midpoint}D, 2))) AS baseline_rmse",
            "sqrt(avg(pow(rating - prediction, 2))) AS rmse",
        )
        for trial, model in enumerate(models)
    )
    trials = materialize(reduce(DataFrame.unionByName, metrics))
    best_trial = trials.orderBy("rmse", "model_rank", desc("reg")).first().trial
    save_model(models[best_trial], model_path)
    return trials.withColumn("is_best", col("trial") == best_trial).drop("trial")
