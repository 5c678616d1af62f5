"""Prepare and audit rating tables with at least the columns ``user_id, item_id, rating``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from starlode.functions.ratings import FIVE_STAR_SCALE, MeanMode, RatingScale
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize
from starlode.session import create_local_df

RATING_KEYS = ["user_id", "item_id"]
COVERAGE_CATEGORIES = ("both_known", "unknown_user", "unknown_item", "both_unknown")


def complete(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, item or rating."""
    return ratings.where(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
    )


def latest(
    ratings: DataFrame, order_by: str = "line_no", *extra_cols: str
) -> DataFrame:
    """Deduplicate by user and item, keeping the complete row with the highest ``order_by`` value.

    Returns the keys, that row's ``order_by``, ``rating`` and ``extra_cols``, and ``n_versions``.
    """
    latest_values = (
        max_by(name, order_by).alias(name) for name in ("rating", *extra_cols)
    )
    by_key = complete(ratings).groupBy(*RATING_KEYS)
    return by_key.agg(
        F.max(order_by).alias(order_by),
        *latest_values,
        F.count("*").alias("n_versions"),
    )


def filter_newer_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest update per key, unless ``existing`` has an equal or higher ``update_no``."""
    latest_updates = materialize(
        latest(updates, "update_no").select(*RATING_KEYS, "rating", "update_no")
    )
    applied = existing.join(latest_updates, RATING_KEYS, "left_semi").selectExpr(
        *RATING_KEYS, "update_no AS applied"
    )
    pending = latest_updates.join(applied, RATING_KEYS, "left").where(
        "applied IS NULL OR applied < update_no"
    )
    return pending.drop("applied")


def exclude_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return complete ratings whose user-item pair is not held out, keeping duplicates."""
    return complete(ratings).join(
        complete(holdout).select(*RATING_KEYS), RATING_KEYS, "left_anti"
    )


def build_training_set(
    ratings: DataFrame, holdout: DataFrame | None = None
) -> DataFrame:
    """Materialize the latest rating per user and item, excluding holdout pairs."""
    training = (
        latest(ratings)
        if holdout is None
        else exclude_holdout(latest(ratings), holdout)
    )
    return materialize(training.select(*RATING_KEYS, "rating"))


def split_latest_holdout(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, rating, ts, subset`` for the last line of each user-item pair.

    ``subset`` is 'holdout' for the latest rating of a user with more than one, and 'training'
    otherwise. Recency is ordered by ``ts`` (nulls earliest), with ties going to the later line.
    """
    deduped = materialize(latest(ratings, "line_no", "ts"))
    user_stats = KeyStats.of(
        deduped, "user_id", last_line="max_by(line_no, struct(ts, line_no))"
    )
    subset_expr = (
        "if(size > 1 AND line_no = last_line, 'holdout', 'training') AS subset"
    )
    return user_stats.attach(deduped, "size", "last_line").selectExpr(
        *RATING_KEYS, "rating", "ts", subset_expr
    )


def get_prediction_targets(holdout: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs in ``holdout`` that need a prediction."""
    return complete(holdout).select(*RATING_KEYS).distinct()


def ratings_from_reviews(
    reviews: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Return ``reviewer_id, asin, rating, ts`` from each pair's latest whole-star review.

    Ties on review time go to the highest rating.
    """
    valid_ratings = list(range(scale.lowest, scale.highest + 1))
    return (
        reviews.where("reviewer_id IS NOT NULL AND asin IS NOT NULL")
        .where(col("overall").isin(valid_ratings))
        .groupBy("reviewer_id", "asin")
        .agg(F.max(struct("review_time", "overall")).alias("winner"))
        .selectExpr(
            "reviewer_id",
            "asin",
            "int(winner.overall) AS rating",
            "unix_seconds(winner.review_time) AS ts",
        )
    )


def user_means(training: DataFrame, scale: RatingScale = FIVE_STAR_SCALE) -> DataFrame:
    """Return ``user_id, n_ratings, mean_exact, mean_truncated`` on the uncentred scale."""
    count, total = F.count("*"), F.sum(scale.center())
    return training.groupBy("user_id").agg(
        count.alias("n_ratings"),
        (MeanMode.EXACT.mean(total, count) + scale.midpoint).alias("mean_exact"),
        (MeanMode.TRUNCATED.mean(total, count) + scale.midpoint)
        .cast("int")
        .alias("mean_truncated"),
    )


def leave_one_out_deviations(
    training: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Compute each rating's centred leave-one-out user mean and its deviation from that mean."""
    centered = training.select(*RATING_KEYS, scale.center().alias("value"))
    user_stats = KeyStats.of(centered, "user_id", total="sum(value)")
    value = col("value")
    exact_mean, truncated_mean = (
        mode.mean_of_others(col("total"), col("size"), value)
        for mode in (MeanMode.EXACT, MeanMode.TRUNCATED)
    )
    return user_stats.attach(centered, "size", "total").select(
        *RATING_KEYS,
        exact_mean.alias("others_mean"),
        truncated_mean.cast("int").alias("others_mean_truncated"),
        (value - exact_mean).alias("deviation"),
        (value - truncated_mean).cast("int").alias("deviation_truncated"),
    )


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Summarize the size, density and skew of the user-item matrix as one row, in a single scan."""
    cells = ratings.dropna(subset=RATING_KEYS).groupBy(*RATING_KEYS).count()
    marginals = cells.groupingSets([["user_id"], ["item_id"]], *RATING_KEYS).agg(
        F.count("*").alias("cells"), F.sum("count").alias("repeats")
    )
    user_filter = "FILTER (WHERE item_id IS NULL)"
    item_filter = "FILTER (WHERE user_id IS NULL)"
    return marginals.selectExpr(
        f"coalesce(sum(repeats) {user_filter}, 0) AS n_rows",
        "count(user_id) AS n_users",
        "count(item_id) AS n_items",
        f"coalesce(sum(cells) {user_filter}, 0) AS n_cells",
        f"try_divide(sum(cells) {user_filter}, double(count(user_id)) * count(item_id)) AS density",
        f"coalesce(max(cells) {user_filter}, 0) AS max_items_per_user",
        f"coalesce(max(cells) {item_filter}, 0) AS max_users_per_item",
    )


def audit_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Summarize the holdout set for each entry in ``COVERAGE_CATEGORIES``.

    Counts rows, distinct keys, keys also present in ``ratings`` and keys with conflicting ratings.
    """
    spark = ratings.sparkSession
    key_summary = materialize(
        complete(holdout)
        .select(*RATING_KEYS, "rating")
        .unionByName(complete(ratings).select(*RATING_KEYS), allowMissingColumns=True)
        .groupBy(*RATING_KEYS)
        .agg(
            expr("count(rating) AS n_held_out"),
            expr("count(*) > count(rating) AS in_ratings"),
            expr("min(rating) < max(rating) AS conflicting"),
        )
    )
    user_stats, item_stats = KeyStats.of_each(
        key_summary.where("n_held_out = 0"), RATING_KEYS
    )
    holdout_keys = user_stats.attach(
        key_summary.where("n_held_out > 0"), "true AS user_known", how="left"
    )
    coverage = expr("""CASE WHEN user_known AND item_known THEN 'both_known'
                WHEN item_known THEN 'unknown_user'
                WHEN user_known THEN 'unknown_item'
                ELSE 'both_unknown' END""")
    all_categories = create_local_df(
        spark, "coverage string", coverage=COVERAGE_CATEGORIES
    )
    return (
        item_stats.attach(holdout_keys, "true AS item_known", how="left")
        .withColumn("coverage", coverage)
        .unionByName(all_categories, allowMissingColumns=True)
        .groupBy("coverage")
        .agg(
            expr("coalesce(sum(n_held_out), 0) AS n_rows"),
            expr("count(n_held_out) AS n_keys"),
            expr("count_if(in_ratings) AS n_keys_in_ratings"),
            expr("count_if(conflicting) AS n_conflicting_keys"),
        )
    )
