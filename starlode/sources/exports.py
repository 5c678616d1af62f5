"""Export warehouse tables to the file formats that the batch jobs read.

Each export writes all rows of a table, unchanged, to the scratch directory and returns the path.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlode import scratch
from starlode.session import run_concurrently
from starlode.sources.formats import CSV_DIALECT
from starlode.sources.tables import load_table
from starlode.sources.writers import format_triple_lines


def export_all(
    spark: SparkSession, data_dir: str, *exports: Callable[[SparkSession, str], str]
) -> list[str]:
    """Run the given exports concurrently and return their output paths."""
    return run_concurrently(
        spark, *(partial(export, spark, data_dir) for export in exports)
    )


def review_files(spark: SparkSession, data_dir: str) -> str:
    """Export reviews as JSON Lines."""
    return _export_json(
        load_table(spark, data_dir, "reviews").select("asin", "overall"), "reviews"
    )


def export_authored_reviews(spark: SparkSession, data_dir: str) -> str:
    """Export reviews as JSON Lines, including the reviewer ID and review time."""
    reviews = load_table(spark, data_dir, "reviews")
    return _export_json(
        reviews.select("asin", "overall", "reviewer_id", "review_time"), "reviews"
    )


def metadata_files(spark: SparkSession, data_dir: str) -> str:
    """Export product metadata as JSON Lines."""
    return _export_json(
        load_table(spark, data_dir, "product_meta").select("asin", "brand"), "metadata"
    )


def export_interactions(spark: SparkSession, data_dir: str) -> str:
    """Export interactions as CSV with a header."""
    return _export_csv(
        load_table(spark, data_dir, "interactions").drop("category"), "interactions"
    )


def rating_files(
    spark: SparkSession, data_dir: str, *, in_line_order: bool = True
) -> str:
    """Export ratings as CSV with a header. Order matters if a job keeps the last line per key."""
    ratings = load_table(spark, data_dir, "ratings")
    if in_line_order:
        ratings = ratings.orderBy("line_no")
    return _export_csv(ratings.drop("line_no"), "ratings")


def holdout_files(spark: SparkSession, data_dir: str) -> str:
    """Export holdout ratings as CSV with a header."""
    return _export_csv(load_table(spark, data_dir, "holdout"), "holdout")


def listed_pair_files(spark: SparkSession, data_dir: str) -> str:
    """Export listed pairs as ``a, b, score`` lines."""
    path = scratch.new_scratch_path(spark, "pairs")
    format_triple_lines(load_table(spark, data_dir, "listed_pairs")).write.text(path)
    return path


def _export_json(df: DataFrame, label: str) -> str:
    path = scratch.new_scratch_path(df.sparkSession, label)
    df.write.option("timeZone", "UTC").json(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    return path


def _export_csv(df: DataFrame, label: str) -> str:
    path = scratch.new_scratch_path(df.sparkSession, label)
    df.write.options(**CSV_DIALECT).csv(path, header=True)
    return path
