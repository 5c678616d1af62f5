"""Queries on reviews and the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs import related, reports
from starlode.operators import aggregates
from starlode.operators.heavy_hitters import heavy_hitters
from starlode.scratch import new_scratch_path
from starlode.sources import exports
from starlode.sources.tables import load_table, load_tables


def product_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read review files and write the mean rating per product to a single sorted CSV file."""
    reviews_path = exports.review_files(spark, data_dir)
    return reports.report_product_ratings(
        spark, reviews_path, new_scratch_path(spark, "products") + ".csv"
    )


def brand_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read review and catalogue files and write the mean rating per brand to a CSV directory."""
    inputs = exports.export_all(
        spark, data_dir, exports.review_files, exports.metadata_files
    )
    return reports.report_brand_ratings(
        spark, *inputs, new_scratch_path(spark, "brands")
    )


def brand_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that the brand report's join drops or duplicates, by reason."""
    return aggregates.audit_brand_join(
        *load_tables(spark, data_dir, "reviews", "product_meta")
    )


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's approximate distinct reviewer count and its reviewed products."""
    return aggregates.estimate_brand_reach(
        *load_tables(spark, data_dir, "reviews", "product_meta")
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2% of all reviews, which are hot keys in downstream jobs."""
    top_products = heavy_hitters(
        load_table(spark, data_dir, "reviews"), "asin", min_share=0.002
    )
    return top_products.withColumnRenamed("estimate", "n_reviews")


def export_reviews_as_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews as ratings with dense integer IDs, plus the user and item ID mappings."""
    return reports.export_ratings(
        load_table(spark, data_dir, "reviews"), new_scratch_path(spark, "export")
    )


def related_products_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar product pairs and frequent itemsets on integer IDs, then map back to ASINs."""
    reviews_path = exports.export_authored_reviews(spark, data_dir)
    return related.find_related_products(
        spark, reviews_path, new_scratch_path(spark, "related")
    )
