"""Rating reports, itemset reports and the ratings export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlode.operators import aggregates
from starlode.operators.apriori import partitioned_itemsets
from starlode.operators.baskets import filter_valid_ids
from starlode.operators.dictionary import build_dictionaries
from starlode.operators.itemsets import (
    frequent_itemsets,
    frequent_itemsets_by_group,
    format_itemsets,
)
from starlode.operators.ratings import RATING_KEYS, ratings_from_reviews
from starlode.operators.sets import Occurrences
from starlode.scratch import materialize
from starlode.session import run_concurrently
from starlode.sources import readers, writers

# Maps each basket case to its (item column, basket column).
BASKET_CASES = {1: ("item_id", "user_id"), 2: ("user_id", "item_id")}


def report_product_ratings(
    spark: SparkSession, reviews_path: str, output_path: str, *, as_folder: bool = False
) -> DataFrame:
    """Write each product's mean rating to one CSV file sorted by ``asin``, overwriting if present.

    ``as_folder`` writes ordered part files instead, which avoids copying them through one machine.
    """
    writers.validate_output_path(spark, output_path, single_file=not as_folder)
    report = materialize(
        aggregates.product_ratings(readers.read_reviews(spark, reviews_path))
    )
    writers.write_sorted_csv(report, output_path, ["asin"], single_file=not as_folder)
    return report


def report_brand_ratings(
    spark: SparkSession, reviews_path: str, metadata_path: str, output_folder: str
) -> DataFrame:
    """Write each brand's mean review rating to a CSV directory sorted by ``brand``."""
    writers.validate_output_path(spark, output_folder)
    reviews = readers.read_reviews(spark, reviews_path)
    metadata = readers.read_metadata(spark, metadata_path)
    report = materialize(aggregates.brand_ratings(reviews, metadata))
    writers.write_sorted_csv(report, output_folder, ["brand"])
    return report


def report_frequent_sets(
    spark: SparkSession,
    basket_case: int,
    interactions_path: str,
    support: int,
    output_path: str,
    *,
    max_size: int | None = None,
    n_chunks: int | None = None,
    as_folder: bool = False,
) -> DataFrame:
    """Write all frequent itemsets to a text report with one line per itemset size.

    Case 1 finds product sets with at least ``support`` reviewers in common; case 2 finds user sets
    with at least ``support`` reviewed products in common. ``n_chunks`` switches to two-pass
    partitioned mining, which gives the same result. ``as_folder`` writes the report as ordered
    part files. Returns ``itemset, set_size, support``.
    """
    if basket_case not in BASKET_CASES:
        raise ValueError(f"basket_case must be 1 or 2, got {basket_case!r}")
    writers.validate_output_path(spark, output_path, single_file=not as_folder)
    interactions = readers.read_interactions(spark, interactions_path)
    occurrences = Occurrences.of(
        filter_valid_ids(interactions), *BASKET_CASES[basket_case]
    )
    if n_chunks is None:
        raw_itemsets = frequent_itemsets(occurrences, support, max_size)
    else:
        raw_itemsets = partitioned_itemsets(occurrences, support, n_chunks, max_size)
    itemsets = materialize(format_itemsets(raw_itemsets))
    writers.write_itemset_report(itemsets, output_path, single_file=not as_folder)
    return itemsets


def publish_itemsets_by_category(
    interactions: DataFrame, support: int, output_path: str
) -> DataFrame:
    """Mine frequent product sets per category and write Parquet partitioned by ``category``."""
    itemsets = frequent_itemsets_by_group(
        filter_valid_ids(interactions), "category", "user_id", "item_id", support
    )
    itemsets = materialize(format_itemsets(itemsets))
    writers.write_table(itemsets, output_path, partition_by=["category"])
    return itemsets


def export_ratings(reviews: DataFrame, output_path: str) -> DataFrame:
    """Convert reviews with string ids into the integer-id ratings files that the other jobs read.

    Under ``output_path``, ``ratings`` holds the CSV files, and ``users`` and ``items`` hold the
    dictionaries that map the integer ids back to the string ids.
    """
    ratings = materialize(ratings_from_reviews(reviews))
    user_dict, item_dict = build_dictionaries(
        ratings, reviewer_id="user_id", asin="item_id"
    )
    encoded = materialize(
        item_dict.encode(user_dict.encode(ratings)).select(
            "reviewer_id", "asin", *RATING_KEYS, "rating", "ts"
        )
    )
    run_concurrently(
        reviews.sparkSession,
        partial(
            writers.write_csv,
            encoded.drop("reviewer_id", "asin"),
            f"{output_path}/ratings",
        ),
        partial(writers.write_table, user_dict.table, f"{output_path}/users"),
        partial(writers.write_table, item_dict.table, f"{output_path}/items"),
    )
    return encoded
