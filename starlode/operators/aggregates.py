"""Rating aggregates per product and per brand.

Reviews are pre-aggregated to one row per product before the join with the catalogue, which keeps
the join small and avoids skew from heavily reviewed products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
)

from starlode.functions.text import is_usable_brand
from starlode.session import create_local_df

TOTAL_COLUMNS = ("n_reviews", "n_ratings", "rating_sum")
JOIN_OUTCOMES = (
    "null_asin",
    "no_metadata",
    "no_usable_brand",
    "one_brand_row",
    "several_brand_rows",
)


def rating_totals(reviews: DataFrame, keys: Sequence[str] = ("asin",)) -> DataFrame:
    """Aggregate ``overall`` into the additive ``TOTAL_COLUMNS`` per key, including null keys."""
    return reviews.groupBy(*keys).agg(
        count("*").alias("n_reviews"),
        count("overall").alias("n_ratings"),
        F.sum("overall").alias("rating_sum"),
    )


def rating_avg() -> Column:
    """Return the mean rating computed from ``TOTAL_COLUMNS``, or null if there are no ratings."""
    return try_divide("rating_sum", "n_ratings").alias("rating_avg")


def merge_totals(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Add the ``existing`` totals to ``updates``, returning only the keys in ``updates``."""
    matched = existing.join(
        updates, existing[key].eqNullSafe(updates[key]), "left_semi"
    )
    combined = matched.select(key, *TOTAL_COLUMNS).unionByName(updates)
    return combined.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``asin, rating_avg`` for every product."""
    return rating_totals(reviews).select("asin", rating_avg())


def count_brand_listings(metadata: DataFrame) -> DataFrame:
    """Count catalogue rows per product and usable brand, as ``asin, brand, n_listings``."""
    valid_listings = metadata.where(is_usable_brand()).where("asin IS NOT NULL")
    return valid_listings.groupBy("asin", "brand").agg(count("*").alias("n_listings"))


def brand_totals(product_totals: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum ``TOTAL_COLUMNS`` per brand, counting a product's reviews once per listing."""
    weighted_sums = (
        expr(f"sum({name} * n_listings) AS {name}") for name in TOTAL_COLUMNS
    )
    return product_totals.join(listings, "asin").groupBy("brand").agg(*weighted_sums)


def brand_ratings(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return ``brand, rating_avg``, averaged over reviews rather than over product means."""
    totals = brand_totals(rating_totals(reviews), count_brand_listings(metadata))
    return totals.select("brand", rating_avg())


def audit_brand_join(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count the reviews :func:`brand_ratings` drops or duplicates, per ``JOIN_OUTCOMES`` entry."""
    catalogue = metadata.groupBy("asin").agg(
        count_if(is_usable_brand()).alias("n_usable")
    )
    products = reviews.groupBy("asin").count().join(catalogue, "asin", "left")
    outcome = expr("""CASE WHEN asin IS NULL THEN 'null_asin'
                WHEN n_usable IS NULL THEN 'no_metadata'
                WHEN n_usable = 0 THEN 'no_usable_brand'
                WHEN n_usable = 1 THEN 'one_brand_row'
                ELSE 'several_brand_rows' END""")
    all_outcomes = create_local_df(
        reviews.sparkSession, "outcome string", outcome=JOIN_OUTCOMES
    )
    return (
        products.withColumn("outcome", outcome)
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            expr("coalesce(sum(count), 0) AS n_reviews"),
            expr("count(asin) AS n_asins"),
            expr("coalesce(sum(count * n_usable), 0) AS n_matches"),
        )
    )


def estimate_brand_reach(
    reviews: DataFrame, metadata: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Return ``brand, n_reviewers, n_products``: approximate distinct reviewers and exact products.

    Per-product HyperLogLog sketches are merged by brand. The standard error is about
    ``1.04 / sqrt(2 ** precision_bits)``. Ids are hashed first because the sketch skips empty strings.
    """
    reviewer_hash = expr("if(reviewer_id IS NULL, NULL, xxhash64(reviewer_id))")
    sketches = reviews.groupBy("asin").agg(
        hll_sketch_agg(reviewer_hash, precision_bits).alias("sketch")
    )
    return (
        sketches.join(count_brand_listings(metadata), "asin")
        .groupBy("brand")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_reviewers"),
            count("*").alias("n_products"),
        )
    )
