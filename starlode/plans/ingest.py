"""Queries that load and validate the raw lines of landed files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlode.jobs import ingest
from starlode.operators.ingest import describe_json_fields
from starlode.scratch import new_scratch_path
from starlode.session import run_concurrently
from starlode.sources import layouts
from starlode.sources.layouts import LineLayout
from starlode.sources.tables import load_feed, load_table


def ingest_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw review lines into a typed table and return each line's parse status."""
    lines = load_feed(spark, data_dir, "json_lines", "reviews")
    return ingest.load_reviews(lines, *_new_output_paths(spark))


def ingest_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw product metadata lines into a typed table, flagging usable brands."""
    lines = load_feed(spark, data_dir, "json_lines", "metadata")
    return ingest.load_metadata(lines, *_new_output_paths(spark))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each JSON feed from all its lines."""
    return describe_json_fields(load_table(spark, data_dir, "json_lines"))


def ingest_interaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw interaction lines into a table of string ids and return each line's parse status."""
    lines = load_feed(spark, data_dir, "csv_lines", "interactions")
    return ingest.load_delimited(lines, layouts.INTERACTIONS, *_new_output_paths(spark))


def ingest_rating_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rating lines into a typed table and return each line's parse status."""
    lines = load_feed(spark, data_dir, "csv_lines", "ratings")
    return ingest.load_delimited(lines, layouts.RATINGS, *_new_output_paths(spark))


def ingest_holdout_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw holdout lines into a typed table and return each line's parse status."""
    lines = load_feed(spark, data_dir, "csv_lines", "holdout")
    return ingest.load_delimited(lines, layouts.HOLDOUT, *_new_output_paths(spark))


def ingest_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw pair lines into one table of distinct unordered item pairs."""
    lines = load_feed(spark, data_dir, "csv_lines", "pairs")
    return ingest.load_pairs(lines, *_new_output_paths(spark))


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each ratings and holdout file as a whole, and publish the valid files."""

    def validate_feed(feed: str, layout: LineLayout) -> DataFrame:
        lines = load_feed(spark, data_dir, "csv_lines", feed)
        results = ingest.publish_valid_files(
            lines, layout, new_scratch_path(spark, feed)
        )
        return results.select(lit(feed).alias("feed"), "*")

    ratings, holdout = run_concurrently(
        spark,
        partial(validate_feed, "ratings", layouts.RATINGS),
        partial(validate_feed, "holdout", layouts.HOLDOUT),
    )
    return ratings.unionByName(holdout)


def _new_output_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "loaded"), new_scratch_path(spark, "quarantine")
