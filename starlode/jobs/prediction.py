"""Jobs that read ratings and holdout files and write sorted ``user, item, prediction`` rows.

Holdout pairs are excluded from the ratings before training. The accuracy report is returned and
also written next to the predictions as ``<output_path>.accuracy.txt``.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starlode.functions.ratings import MeanMode
from starlode.functions.sketches import fingerprint
from starlode.jobs.similarity import publish_pairs
from starlode.operators.als import AlsTrainer
from starlode.operators.baskets import collect_sorted_lists
from starlode.operators.evaluation import error_histogram, join_ground_truth
from starlode.operators.factorization import AlsSettings
from starlode.operators.lsh import jaccard_join
from starlode.operators.neighborhood import (
    DEFAULT_NEIGHBORS,
    ItemBasedModel,
    UserBasedModel,
)
from starlode.operators.ratings import (
    RATING_KEYS,
    split_latest_holdout,
    get_prediction_targets,
    build_training_set,
    exclude_holdout,
)
from starlode.operators.sets import SetFamily
from starlode.scratch import materialize
from starlode.session import run_concurrently
from starlode.sources.filesystem import HadoopPath
from starlode.sources.readers import read_holdout, read_pairs, read_ratings
from starlode.sources.writers import (
    validate_output_path,
    is_complete_output_dir,
    write_csv,
    write_triples,
)

logger = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_TRAINING_ROWS"


@dataclass(frozen=True)
class AccuracyReport:
    """Holdout row counts per absolute error band, and the RMSE (None if no rows were scored)."""

    bands: dict[str, int]
    rmse: float | None

    def __str__(self) -> str:
        lines = [f"{band}: {count}" for band, count in self.bands.items()]
        return "\n".join([*lines, f"RMSE: {'NaN' if self.rmse is None else self.rmse}"])


@dataclass(frozen=True)
class PredictionRun:
    """The predictions and accuracy report written by a prediction job."""

    predictions: DataFrame
    accuracy: AccuracyReport


def split_ratings(
    spark: SparkSession, ratings_path: str, training_path: str, holdout_path: str
) -> DataFrame:
    """Split ratings into the training and holdout files that the prediction jobs read.

    Each user's latest rating is held out, unless it is their only one. Ratings are deduplicated by
    user and item, keeping the last. Returns all written rows with a ``subset`` column.
    """
    for path in (training_path, holdout_path):
        validate_output_path(spark, path)
    split_df = materialize(split_latest_holdout(read_ratings(spark, ratings_path)))
    run_concurrently(
        spark,
        partial(
            write_csv,
            split_df.where("subset = 'training'").drop("subset"),
            training_path,
        ),
        partial(
            write_csv,
            split_df.where("subset = 'holdout'").drop("subset", "ts"),
            holdout_path,
        ),
    )
    return split_df


def predict_with_factors(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    *,
    rank: int = AlsSettings.rank,
    iterations: int = AlsSettings.iterations,
    regularization: float = AlsSettings.regularization,
    seed: int = AlsSettings.seed,
    single_file: bool = False,
) -> PredictionRun:
    """Predict ratings with ALS. Pairs with an unknown user or item are dropped and not scored."""
    validate_output_path(spark, output_path, single_file)
    ratings, holdout = _read_inputs(spark, ratings_path, holdout_path)
    trainer = AlsTrainer(exclude_holdout(ratings, holdout))
    model = trainer.fit(AlsSettings(rank, iterations, regularization, seed))
    return _publish(
        model.predict(get_prediction_targets(holdout)),
        holdout,
        output_path,
        single_file,
    )


def predict_from_users(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_NEIGHBORS,
    means: MeanMode = MeanMode.TRUNCATED,
    single_file: bool = False,
) -> PredictionRun:
    """Predict each rating from the item's top ``k`` raters by correlation with the target user."""
    validate_output_path(spark, output_path, single_file)
    ratings, holdout = _read_inputs(spark, ratings_path, holdout_path)
    model = UserBasedModel(build_training_set(ratings, holdout), means)
    return _publish(
        model.predict(get_prediction_targets(holdout), k),
        holdout,
        output_path,
        single_file,
    )


def predict_from_items(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_NEIGHBORS,
    means: MeanMode = MeanMode.TRUNCATED,
    single_file: bool = False,
) -> PredictionRun:
    """Predict each rating from the user's top ``k`` items by correlation with the target item."""
    validate_output_path(spark, output_path, single_file)
    ratings, holdout = _read_inputs(spark, ratings_path, holdout_path)
    model = ItemBasedModel(build_training_set(ratings, holdout), means)
    return _publish(
        model.predict(get_prediction_targets(holdout), k),
        holdout,
        output_path,
        single_file,
    )


def predict_from_listed_items(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    holdout_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_NEIGHBORS,
    means: MeanMode = MeanMode.TRUNCATED,
    single_file: bool = False,
) -> PredictionRun:
    """Run item-based prediction with neighbors restricted to the item pairs in ``pairs_path``."""
    validate_output_path(spark, output_path, single_file)
    (ratings, holdout), pairs = run_concurrently(
        spark,
        partial(_read_inputs, spark, ratings_path, holdout_path),
        partial(read_pairs, spark, pairs_path),
    )
    model = ItemBasedModel(build_training_set(ratings, holdout), means)
    predictions = model.predict(get_prediction_targets(holdout), k, pairs)
    return _publish(predictions, holdout, output_path, single_file)


def predict_from_similar_items(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    pairs_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_NEIGHBORS,
    means: MeanMode = MeanMode.TRUNCATED,
    single_file: bool = False,
) -> PredictionRun:
    """Write the training set's similar item pairs to ``pairs_path``, then predict from them.

    A rerun skips the similarity join if the path holds complete output for the same training set,
    and fails if it holds anything else. The returned predictions also include ``partner_ids``: the
    user's items that were candidate neighbors according to the pairs.
    """
    validate_output_path(spark, output_path, single_file)
    ratings, holdout = _read_inputs(spark, ratings_path, holdout_path)
    model = ItemBasedModel(build_training_set(ratings, holdout), means)
    _ensure_pairs(spark, model.family, pairs_path)
    pairs = read_pairs(spark, pairs_path)
    targets = get_prediction_targets(holdout)
    candidates = model.listed_candidates(targets, pairs)
    predictions = (
        model.combine(targets, model.best_of(candidates, k))
        .join(
            collect_sorted_lists(candidates, RATING_KEYS, "neighbor_id", "partner_ids"),
            RATING_KEYS,
            "left",
        )
        .select(
            *RATING_KEYS,
            expr("coalesce(partner_ids, array()) AS partner_ids"),
            "prediction",
        )
    )
    return _publish(predictions, holdout, output_path, single_file)


def _ensure_pairs(spark: SparkSession, raters: SetFamily, pairs_path: str) -> None:
    """Write similar item pairs with a fingerprint of their input, or validate existing output."""
    pairs_dir = HadoopPath(spark.sparkContext, pairs_path)
    input_fingerprint = " ".join(
        map(str, raters.cells.selectExpr(fingerprint("owner, member")).first()[0])
    )
    if not pairs_dir.exists():
        with pairs_dir.staged() as staging_dir:
            publish_pairs(jaccard_join(raters), str(staging_dir))
            (staging_dir / _FINGERPRINT_FILE).write([input_fingerprint])
        return
    is_complete = (
        is_complete_output_dir(spark, pairs_path)
        and (pairs_dir / _FINGERPRINT_FILE).exists()
    )
    if (
        not is_complete
        or (pairs_dir / _FINGERPRINT_FILE).read_text() != input_fingerprint
    ):
        raise FileExistsError(
            f"{pairs_dir} does not hold the complete pairs of these training rows; name another path"
        )
    logger.info("Reusing the similar items in %s", pairs_path)


def _read_inputs(
    spark: SparkSession, ratings_path: str, holdout_path: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        partial(read_ratings, spark, ratings_path),
        partial(read_holdout, spark, holdout_path),
    )


def _publish(
    predictions: DataFrame, holdout: DataFrame, output_path: str, single_file: bool
) -> PredictionRun:
    """Write the accuracy report, then the predictions, so their presence marks the job complete."""
    predictions = materialize(predictions)
    output_df = predictions.select(*RATING_KEYS, "prediction")
    histogram = error_histogram(join_ground_truth(output_df, holdout)).collect()
    report = AccuracyReport(
        {row.error_band: row.n_rows for row in histogram}, histogram[0].rmse
    )
    report_path = f"{str(output_path).rstrip('/')}.accuracy.txt"
    HadoopPath(output_df.sparkSession.sparkContext, report_path).write(
        [f"{report}\n"], replace=True
    )
    write_triples(output_df, output_path, single_file=single_file)
    return PredictionRun(predictions, report)
