"""Queries that prepare, describe and reshape the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.ratings import FIVE_STAR_SCALE
from starlode.jobs.prediction import split_ratings
from starlode.operators import baskets, graph, ratings
from starlode.operators.ratings import RATING_KEYS, build_training_set
from starlode.plans.itemsets import PAGE_SIZE
from starlode.scratch import new_scratch_path
from starlode.sources import exports
from starlode.sources.tables import load_table, load_tables
from starlode.sources.writers import write_table


def load_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest rating for each user-item pair, excluding holdout pairs."""
    return build_training_set(*load_tables(spark, data_dir, "ratings", "holdout"))


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table with the latest raw and centred rating per non-holdout pair."""
    training = _load_latest_training_rows(spark, data_dir).selectExpr(
        *RATING_KEYS,
        "line_no",
        "rating",
        f"rating - {FIVE_STAR_SCALE.midpoint} AS centered_rating",
        "n_versions",
    )
    return write_table(training, new_scratch_path(spark, "training"))


def make_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings into training and holdout files, holding out each user's latest rating."""
    outputs = new_scratch_path(spark, "training"), new_scratch_path(spark, "holdout")
    return split_ratings(spark, exports.rating_files(spark, data_dir), *outputs)


def holdout_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the holdout for cold-start users and items, overlap with ratings, and conflicts."""
    return ratings.audit_holdout(*load_tables(spark, data_dir, "ratings", "holdout"))


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, density and skew of the user-item matrix."""
    return ratings.summarize_matrix(load_table(spark, data_dir, "ratings"))


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles of each user's ratings by item and each item's ratings by user."""
    return baskets.build_profiles(
        ratings.latest(load_table(spark, data_dir, "ratings"))
    )


def rating_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rating profiles into pages of 1,000 ratings to bound row size."""
    return baskets.build_profile_pages(
        ratings.latest(load_table(spark, data_dir, "ratings")), PAGE_SIZE
    )


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean training rating, the fallback for neighbourhood prediction."""
    return ratings.user_means(_load_latest_training_rows(spark, data_dir))


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training rating's deviation from the mean of the user's other ratings."""
    return ratings.leave_one_out_deviations(load_training(spark, data_dir))


def characteristic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero entries of the binary user-item matrix, with dense indices."""
    return baskets.matrix_cells(load_table(spark, data_dir, "ratings"))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse binary rater vector for each item, along with its L2 norm."""
    return baskets.sparse_item_vectors(load_table(spark, data_dir, "ratings"))


def item_vector_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the item vectors into pages of 1,000 users to bound row size for popular items."""
    return baskets.item_vector_pages(load_table(spark, data_dir, "ratings"), PAGE_SIZE)


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the ratings, so each user and item has enough data for correlations."""
    return graph.dense_core(
        build_training_set(load_table(spark, data_dir, "ratings")), min_ratings=5
    )


def _load_latest_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_ratings, holdout = load_tables(spark, data_dir, "ratings", "holdout")
    return ratings.exclude_holdout(ratings.latest(raw_ratings), holdout)
