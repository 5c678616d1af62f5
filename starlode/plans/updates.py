"""Queries that update stored tables incrementally through batch merges and streaming."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starlode.jobs import incremental
from starlode.jobs.reports import BASKET_CASES
from starlode.operators.baskets import filter_valid_ids
from starlode.operators.itemsets import format_itemsets
from starlode.operators.neighborhood import ItemBasedModel
from starlode.operators.ratings import RATING_KEYS, build_training_set
from starlode.plans.itemsets import IS_FREQUENT, MIN_PRODUCT_SUPPORT, MIN_USER_SUPPORT
from starlode.scratch import new_scratch_path
from starlode.session import run_concurrently
from starlode.sources.tables import load_feed, load_table, load_tables
from starlode.streaming.mining import SimilarItems, WatchSetSupport
from starlode.streaming.ratings import (
    IncrementalAlsRefresh,
    LatestRatings,
    PredictionMonitor,
)
from starlode.streaming.replay import replay, replay_lines
from starlode.streaming.reviews import (
    BrandRatings,
    MonthlyProductRatings,
    ProductRatings,
)

# Loads at or after this timestamp are merged into a table built from the earlier loads.
NEW_LOAD_START_TS = "2023-10-01 00:00:00+00:00"

# Category whose interaction file arrives after the frequent itemsets for all others are stored.
NEW_CATEGORY = "grooming"


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all update batches into the ratings table and return it with the change per key."""
    ratings, updates = load_tables(spark, data_dir, "ratings", "rating_updates")
    table = incremental.CurrentRatings(spark, new_scratch_path(spark, "ratings"))
    table.create(ratings)
    before = table.read()
    table.merge(updates)
    return table.compare_with(before)


def merge_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean product ratings before and after merging new reviews into the stored totals."""
    reviews = load_table(spark, data_dir, "reviews")
    is_initial_load = expr(f"loaded_at < TIMESTAMP_LTZ '{NEW_LOAD_START_TS}'")
    table = incremental.ProductTotals(spark, new_scratch_path(spark, "products"))
    table.merge(reviews.where(is_initial_load))
    before = table.read().toDF("old_asin", "n_before", "rating_avg_before")
    table.merge(reviews.where(~is_initial_load))
    joined = (
        table.read()
        .join(before, expr("asin <=> old_asin"), "left")
        .fillna({"n_before": 0})
    )
    return joined.select(
        "asin", "n_before", "rating_avg_before", "n_ratings", "rating_avg"
    )


def refresh_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rating updates to the similar items table and return the changes."""
    ratings, updates = load_tables(spark, data_dir, "ratings", "rating_updates")
    table = incremental.SimilarItems(spark, new_scratch_path(spark, "similar"))
    table.create(ratings)
    return table.refresh(updates)


def refresh_item_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rating updates to the item correlations table and return the changes."""
    ratings, updates = load_tables(spark, data_dir, "ratings", "rating_updates")
    table = incremental.ItemWeights(spark, new_scratch_path(spark, "weights"))
    table.create(ratings)
    return table.refresh(updates)


def refresh_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new interactions to the frequent product and reviewer sets and return the changes."""
    interactions = filter_valid_ids(load_table(spark, data_dir, "interactions"))
    is_new = col("category") == NEW_CATEGORY

    def refresh(basket_case: int, min_support: int) -> DataFrame:
        item_col, basket_col = BASKET_CASES[basket_case]
        table = incremental.FrequentItemsets(
            spark, new_scratch_path(spark, "sets"), item_col, basket_col, min_support
        )
        table.create(interactions.where(~is_new))
        changes = format_itemsets(table.refresh(interactions.where(is_new)))
        return changes.select(lit(basket_case).alias("basket_case"), "*")

    tasks = partial(refresh, 1, MIN_PRODUCT_SUPPORT), partial(
        refresh, 2, MIN_USER_SUPPORT
    )
    return DataFrame.unionByName(*run_concurrently(spark, *tasks))


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean rating per product from a stream of raw review files."""
    job = ProductRatings(
        spark,
        new_scratch_path(spark, "products"),
        new_scratch_path(spark, "quarantine"),
    )
    return replay_lines(job, load_feed(spark, data_dir, "json_lines", "reviews"))


def stream_brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean rating per brand from a stream of reviews."""
    reviews, metadata = load_tables(spark, data_dir, "reviews", "product_meta")
    job = BrandRatings(spark, new_scratch_path(spark, "brands"), metadata)
    return replay(job, reviews.select("asin", "overall", "loaded_at"), "loaded_at")


def stream_monthly_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly product ratings from a stream with late and duplicate reviews."""
    columns = ["asin", "reviewer_id", "overall", "review_time", "loaded_at"]
    reviews = load_table(spark, data_dir, "reviews").select(*columns)
    return replay(
        MonthlyProductRatings(spark, new_scratch_path(spark, "months")),
        reviews,
        "loaded_at",
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user-item pair from out-of-order and duplicate updates."""
    updates = load_table(spark, data_dir, "rating_updates")
    return replay(
        LatestRatings(spark, new_scratch_path(spark, "ratings")), updates, "batch_no"
    )


def stream_watch_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the support count of each watch set from a stream of interactions."""
    interactions, watch_sets = load_tables(
        spark, data_dir, "interactions", "watch_sets"
    )
    job = WatchSetSupport(spark, new_scratch_path(spark, "supports"), watch_sets)
    return replay(job, interactions.drop("rating"), "category").selectExpr(
        "*", IS_FREQUENT
    )


def stream_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the similar items table from a stream of ratings."""
    ratings = load_table(spark, data_dir, "ratings").select("line_no", *RATING_KEYS)
    return replay(
        SimilarItems(spark, new_scratch_path(spark, "similar")), ratings, "line_no"
    )


def stream_prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the RMSE of a fixed item-based model on each batch of rating updates."""
    ratings, updates = load_tables(spark, data_dir, "ratings", "rating_updates")
    job = PredictionMonitor(
        spark,
        new_scratch_path(spark, "monitor"),
        ItemBasedModel(build_training_set(ratings)),
    )
    return replay(job, updates, "batch_no")


def stream_als_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ALS model from a stream of rating updates and return the published model."""
    ratings, updates = load_tables(spark, data_dir, "ratings", "rating_updates")
    return replay(
        IncrementalAlsRefresh(spark, new_scratch_path(spark, "model"), ratings),
        updates,
        "batch_no",
    )
