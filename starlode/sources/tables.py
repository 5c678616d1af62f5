"""Schemas and loaders for warehouse tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

_RAW_LINES_SCHEMA = "file_name string, line_no bigint, feed string, raw_line string"

SCHEMAS = {
    "reviews": (
        "asin string, reviewer_id string, overall double, helpful array<int>, summary string, "
        "review_text string, review_time timestamp, loaded_at timestamp"
    ),
    "product_meta": (
        "asin string, brand string, title string, price double, categories array<string>, "
        "description string"
    ),
    "interactions": "user_id string, item_id string, rating int, category string",
    "ratings": "line_no bigint, user_id bigint, item_id bigint, rating int, ts bigint",
    "holdout": "user_id bigint, item_id bigint, rating int",
    "rating_updates": (
        "update_no bigint, batch_no int, user_id bigint, item_id bigint, rating int, ts bigint"
    ),
    "listed_pairs": "id_a bigint, id_b bigint, score double",
    "watch_sets": "set_id bigint, item_ids array<string>",
    "json_lines": _RAW_LINES_SCHEMA,
    "csv_lines": _RAW_LINES_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several warehouse tables."""
    return [load_table(spark, data_dir, name) for name in names]


def load_feed(spark: SparkSession, data_dir: str, name: str, feed: str) -> DataFrame:
    """Read ``file_name, line_no, raw_line`` for one feed from a table of raw lines."""
    lines = load_table(spark, data_dir, name)
    return lines.where(lines["feed"] == feed).drop("feed")
