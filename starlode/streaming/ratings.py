"""Current ratings, prediction quality and factor models over a stream of rating updates.

Updates are ``update_no, batch_no, user_id, item_id, rating, ts`` rows. They may arrive out of
order or be duplicated; ``update_no`` is the sequence number that defines their order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs import models
from starlode.jobs.incremental import base_ratings, build_ratings_upsert
from starlode.operators.als import AlsTrainer
from starlode.operators.evaluation import accuracy
from starlode.operators.factorization import AlsSettings
from starlode.operators.neighborhood import NeighborhoodModel
from starlode.operators.ratings import (
    RATING_KEYS,
    complete,
    latest,
    filter_newer_updates,
    get_prediction_targets,
)
from starlode.operators.sizing import fits_broadcast
from starlode.scratch import materialize
from starlode.sources.store import Change, append, upsert
from starlode.streaming.base import StreamingJob


class LatestRatings(StreamingJob):
    """Keeps the update with the highest ``update_no`` for each user-item pair.

    The table's upsert precedence resolves conflicts, so the job needs no streaming state.

    Output columns: ``user_id, item_id, update_no, rating, ts``.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return complete(stream).select(*RATING_KEYS, "update_no", "rating", "ts")

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        return {
            "ratings": build_ratings_upsert(
                latest(batch, "update_no", "ts").select(*batch.columns)
            )
        }

    def result(self) -> DataFrame:
        return self.store.read("ratings")


class PredictionMonitor(StreamingJob):
    """Tracks a fixed model's prediction error for each source batch of updates.

    Output columns: ``batch_no, n_scored, rmse``.
    """

    def __init__(self, spark: SparkSession, path: str, model: NeighborhoodModel):
        super().__init__(spark, path)
        # All batches reuse the statistics, so compute them outside any batch's scratch scope.
        model.family.both_axes()
        self._model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = complete(stream).select(
            "update_no", "batch_no", *RATING_KEYS, "rating"
        )
        return updates.dropDuplicates(["update_no"])

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        return {
            "predictions": append(
                batch.join(
                    self._model.predict(get_prediction_targets(batch)), RATING_KEYS
                )
            )
        }

    def predictions(self) -> DataFrame:
        """Return the deduplicated updates processed so far, each with its ``prediction``."""
        return self.store.read("predictions")

    def result(self) -> DataFrame:
        return accuracy(self.predictions(), "batch_no").select(
            "batch_no", "n_scored", "rmse"
        )


class IncrementalAlsRefresh(StreamingJob):
    """Updates the ALS model at ``path``; load it with :func:`starlode.jobs.models.load_model`.

    The first run fits the model on ``ratings``. Each batch then recomputes the factors of users and
    items whose ratings changed, including new ones, holding the other side's factors fixed. Every
    ``refit_every`` batches, a full refit propagates the changes to all other factors.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ratings: DataFrame,
        settings: AlsSettings = AlsSettings(),
        refit_every: int = 100,
    ):
        super().__init__(spark, path)
        self._refit_every = refit_every
        if "ratings" not in self.store:
            initial_ratings = materialize(base_ratings(ratings))
            model = AlsTrainer(initial_ratings).fit(settings)
            models.commit_model(
                self.store, model, ratings=build_ratings_upsert(initial_ratings)
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return complete(stream).select(*RATING_KEYS, "rating", "update_no")

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        model = models.read_model_from_store(self.store)
        stored_ratings = self.store.read("ratings")
        updates = materialize(filter_newer_updates(batch, stored_ratings))
        merged_ratings = stored_ratings.join(
            updates, RATING_KEYS, "left_anti"
        ).unionByName(updates)
        if (batch_id + 1) % self._refit_every == 0:
            new_model = AlsTrainer(merged_ratings, model.scale).fit(model.settings)
            return {
                "ratings": build_ratings_upsert(updates),
                **models.build_factor_changes(new_model),
            }
        if not fits_broadcast(updates):
            # Materialize the merged ratings to avoid repeating the full shuffle on every read.
            merged_ratings = materialize(merged_ratings)
        user_factors, item_factors = model.solve_around(updates, merged_ratings)
        return {
            "ratings": build_ratings_upsert(updates),
            "users": upsert(user_factors, ["user_id"]),
            "items": upsert(item_factors, ["item_id"]),
        }

    def result(self) -> DataFrame:
        return models.read_model_from_store(self.store).factors()
