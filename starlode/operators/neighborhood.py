"""User-based and item-based collaborative filtering.

``training`` is a materialized table with one ``user_id, item_id, rating`` row per user and item, as
returned by :func:`starlode.operators.ratings.build_training_set`. ``targets`` are distinct pairs of
``user_id, item_id``. Weights are computed only for the pairs that the targets need.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit

from starlode.functions.correlation import neighbour_rank_key
from starlode.functions.measures import Jaccard
from starlode.functions.ratings import FIVE_STAR_SCALE, MeanMode, RatingScale
from starlode.operators.cooccurrence import correlate_pairs
from starlode.operators.neighbor_blocks import top_neighbors_by_block
from starlode.operators.neighbor_search import (
    correlatable_candidates,
    listed_candidates,
)
from starlode.operators.pair_weights import with_weights
from starlode.operators.pairs import symmetrize_pairs
from starlode.operators.ranking import top_per_key
from starlode.operators.ratings import RATING_KEYS
from starlode.operators.sets import SetFamily
from starlode.operators.similarity import exact_join
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize
from starlode.session import run_concurrently

DEFAULT_NEIGHBORS = 3
PREDICTION_DECIMALS = 9
SCORE_DECIMALS = 6


class NeighborhoodModel(ABC):
    """Predicts a rating from the neighbours with the highest signed, nonzero Pearson weight."""

    owner: str
    member: str

    def __init__(
        self,
        training: DataFrame,
        means: MeanMode = MeanMode.TRUNCATED,
        scale: RatingScale = FIVE_STAR_SCALE,
    ):
        self.means, self.scale = MeanMode(means), scale
        cells = self._as_cells(
            training.select(*RATING_KEYS, scale.center().alias("value"))
        )
        self.family = SetFamily(cells, total="sum(value)")

    def predict(
        self,
        targets: DataFrame,
        k: int = DEFAULT_NEIGHBORS,
        pairs: DataFrame | None = None,
        *,
        clamp: bool = False,
        drop_unknown: bool = False,
    ) -> DataFrame:
        """Return ``user_id, item_id, prediction`` for every target.

        If ``pairs`` is given, only ids paired in it, in either order, can be neighbours.
        ``clamp`` clips predictions to the rating scale; user-based ones can fall outside it.
        ``drop_unknown`` omits the targets whose user or item has no training row.
        """
        targets = targets.select(*RATING_KEYS)
        if drop_unknown:
            owner_stats, member_stats = self.family.both_axes()
            known_targets = owner_stats.keyed(self.owner).attach(
                member_stats.keyed(self.member).attach(targets)
            )
            targets = known_targets.select(*RATING_KEYS)
        predictions = self.combine(targets, self.neighbors(targets, k, pairs))
        if clamp:
            return predictions.withColumn(
                "prediction", self.scale.clamp(col("prediction"))
            )
        return predictions

    def predict_for_each_k(
        self, targets: DataFrame, k_values: Sequence[int]
    ) -> DataFrame:
        """Like :meth:`predict`, for each neighbourhood size in ``k_values``, using one search."""
        exploded_k = explode(lit(list(k_values)))
        neighbors = self.neighbors(targets, max(k_values)).withColumn("k", exploded_k)
        targets_with_k = targets.select(*RATING_KEYS, exploded_k.alias("k"))
        return self.combine(
            targets_with_k,
            neighbors.where("neighbor_rank <= k"),
            keys=[*RATING_KEYS, "k"],
        )

    def neighbors(
        self,
        targets: DataFrame,
        k: int = DEFAULT_NEIGHBORS,
        pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Return the neighbours used for each prediction.

        Columns: ``user_id, item_id, neighbor_rank, neighbor_id, weight, n_common`` and the
        neighbour's centred rating, ``value``.
        """
        search_df = (
            targets.select(*RATING_KEYS)
            if pairs is None
            else self.listed_candidates(targets, pairs)
        )
        target_cells = self._as_cells(search_df).withColumnRenamed(
            "neighbor_id", "neighbor"
        )
        block_neighbors, unresolved = top_neighbors_by_block(
            self.family, target_cells, k, self.means
        )
        if unresolved is None:
            return self._renamed(block_neighbors)
        if pairs is None:
            search_df = self._stored(
                correlatable_candidates(self.family, unresolved, k, self.means)
            )
        elif block_neighbors is not None:
            search_df = materialize(
                search_df.join(self._renamed(unresolved), RATING_KEYS, "left_semi")
            )
        fallback_neighbors = self.best_of(search_df, k)
        return (
            fallback_neighbors
            if block_neighbors is None
            else fallback_neighbors.unionByName(self._renamed(block_neighbors))
        )

    def listed_candidates(self, targets: DataFrame, pairs: DataFrame) -> DataFrame:
        """Materialize ``user_id, item_id, neighbor_id, value`` for all candidates in ``pairs``."""
        target_cells = self._as_cells(targets.select(*RATING_KEYS))
        return self._stored(listed_candidates(self.family, target_cells, pairs))

    def best_of(self, candidates: DataFrame, k: int) -> DataFrame:
        """Score materialized candidates; keep the top ``k`` per target, as in :meth:`neighbors`."""
        pair_columns = self.owner, "neighbor_id"
        scored = with_weights(
            self.family, candidates, pair_columns, self.member, self.means
        )
        return materialize(_top_neighbors(scored, k))

    def combine(
        self,
        targets: DataFrame,
        neighbors: DataFrame,
        keys: Sequence[str] = RATING_KEYS,
    ) -> DataFrame:
        """Add ``prediction``. With no neighbours, fall back to the user mean, then the midpoint."""
        estimates = (
            self._votes(neighbors)
            .groupBy(*keys)
            .agg(_weighted_mean().alias("estimate"))
        )
        with_stats = self._users.attach(targets, "size", "total", how="left")
        user_mean = coalesce(self.means.mean(col("total"), col("size")), lit(0))
        centered = coalesce(self._from_estimate(col("estimate"), user_mean), user_mean)
        prediction = F.round(centered + self.scale.midpoint, PREDICTION_DECIMALS)
        joined = with_stats.join(estimates, list(keys), "left")
        return joined.select(*targets.columns, prediction.alias("prediction"))

    def _as_cells(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({self.owner: "owner", self.member: "member"})

    def _renamed(self, candidates: DataFrame) -> DataFrame:
        column_mapping = {
            "owner": self.owner,
            "member": self.member,
            "neighbor": "neighbor_id",
        }
        return candidates.withColumnsRenamed(column_mapping)

    def _stored(self, candidates: DataFrame) -> DataFrame:
        return materialize(self._renamed(candidates))

    @property
    @abstractmethod
    def _users(self) -> KeyStats:
        """Count and sum of each user's centred ratings."""

    @abstractmethod
    def _votes(self, neighbors: DataFrame) -> DataFrame:
        """Return the neighbours with the ``value`` that each contributes to the weighted mean."""

    @abstractmethod
    def _from_estimate(self, estimate: Column, user_mean: Column) -> Column:
        """Convert the neighbours' weighted mean into a centred prediction."""


class UserBasedModel(NeighborhoodModel):
    """Predicts the user's mean plus similar users' weighted deviations (Resnick et al., 1994)."""

    owner, member = "user_id", "item_id"

    @property
    def _users(self) -> KeyStats:
        return self.family.sizes.keyed("user_id")

    def _votes(self, neighbors: DataFrame) -> DataFrame:
        value = col("value")
        neighbor_mean = self.means.mean_of_others(col("total"), col("size"), value)
        with_stats = self.family.sizes.keyed("neighbor_id").attach(
            neighbors, "size", "total"
        )
        return with_stats.withColumn("value", value - neighbor_mean)

    def _from_estimate(self, estimate: Column, user_mean: Column) -> Column:
        return user_mean + estimate


class ItemBasedModel(NeighborhoodModel):
    """Predicts the user's weighted mean rating of correlated items (Sarwar et al., 2001)."""

    owner, member = "item_id", "user_id"

    def recommend(
        self, n: int = 10, k: int = DEFAULT_NEIGHBORS, min_similarity: float = 0.5
    ) -> DataFrame:
        """Return each user's top ``n`` unrated items as ``user_id, item_id, rec_rank, score``.

        An item is scored from the user's rated items whose rater sets have a Jaccard similarity of
        at least ``min_similarity`` with its own. Pairs with identical raters are skipped, as anyone
        who rated one item has already rated the other.
        """
        family = self.family
        similar_pairs = exact_join(family, Jaccard(min_similarity, min_common=2)).where(
            "similarity < 1"
        )
        weights = materialize(
            correlate_pairs(family, materialize(similar_pairs), self.means)
        )
        edges = symmetrize_pairs(weights, "owner", "item_id")
        rated = family.cells.selectExpr("member AS user_id", "owner AS item_id")
        unrated = (
            family.owners.join(family.cells, edges)
            .withColumnsRenamed({"owner": "neighbor_id", "member": "user_id"})
            .join(rated, RATING_KEYS, "left_anti")
        )
        score = F.round(_weighted_mean() + self.scale.midpoint, SCORE_DECIMALS)
        scores = (
            _top_neighbors(unrated, k).groupBy(*RATING_KEYS).agg(score.alias("score"))
        )
        top_items = top_per_key(
            scores, ["user_id"], [desc("score"), "item_id"], n, rank="rec_rank"
        )
        return top_items.select(*RATING_KEYS, "rec_rank", "score")

    @property
    def _users(self) -> KeyStats:
        return self.family.members.keyed("user_id")

    def _votes(self, neighbors: DataFrame) -> DataFrame:
        return neighbors

    def _from_estimate(self, estimate: Column, user_mean: Column) -> Column:
        return estimate


def predict_with_all_models(
    training: DataFrame,
    targets: DataFrame,
    listed_pairs: DataFrame,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> dict[str, DataFrame]:
    """Run the three neighbourhood predictors concurrently and return materialized predictions."""
    user_model = UserBasedModel(training, scale=scale)
    item_model = ItemBasedModel(training, scale=scale)
    item_stats_tasks = (
        lambda: item_model.family.sizes,
        lambda: item_model.family.members,
    )
    run_concurrently(
        training.sparkSession, lambda: user_model.family.sizes, *item_stats_tasks
    )
    tasks = {
        "user_cf": lambda: materialize(user_model.predict(targets)),
        "item_cf": lambda: materialize(item_model.predict(targets)),
        "item_cf_listed_pairs": lambda: materialize(
            item_model.predict(targets, pairs=listed_pairs)
        ),
    }
    return dict(zip(tasks, run_concurrently(training.sparkSession, *tasks.values())))


def predict_user_mean(
    training: DataFrame,
    targets: DataFrame,
    means: MeanMode = MeanMode.TRUNCATED,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Add the baseline ``prediction``: the user's mean, or the midpoint for an unknown user."""
    centered_ratings = training.select("user_id", scale.center().alias("value"))
    user_stats = KeyStats.of(centered_ratings, "user_id", total="sum(value)")
    user_mean = coalesce(means.mean(col("total"), col("size")), lit(0.0))
    with_stats = user_stats.attach(targets, "size", "total", how="left")
    return with_stats.select(
        *targets.columns, (user_mean + scale.midpoint).alias("prediction")
    )


def _top_neighbors(scored: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        scored,
        RATING_KEYS,
        [neighbour_rank_key().desc(), "neighbor_id"],
        k,
        rank="neighbor_rank",
    )


def _weighted_mean() -> Column:
    return expr("sum(weight * value) / sum(abs(weight))")
