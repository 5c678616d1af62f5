"""Ingest raw lines into typed tables and quarantine malformed lines.

The input schema is ``file_name, line_no, raw_line``, as returned by
:func:`starlode.sources.readers.read_lines` for landed files. Each line is parsed once. Malformed
lines are written unchanged to a quarantine table, with their source file and line number.
"""

from functools import partial

from pyspark.sql import DataFrame

from starlode.functions.text import is_usable_brand
from starlode.operators import ingest
from starlode.operators.pairs import PAIR_COLUMNS, normalized
from starlode.operators.skew import skew_join
from starlode.scratch import materialize
from starlode.session import run_concurrently
from starlode.sources import layouts
from starlode.sources.layouts import LineLayout
from starlode.sources.writers import write_table


def load_reviews(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load JSON review records. Returns every line's ``status``, ``asin`` and ``overall``."""
    return _load(
        ingest.classify_json(lines, ingest.REVIEW_JSON_FIELDS),
        table_path,
        quarantine_path,
    )


def load_metadata(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load JSON catalogue records. Returns every line's ``status, asin, brand`` and ``usable``."""
    classified = ingest.classify_json(lines, ingest.METADATA_JSON_FIELDS)
    return _load(
        classified.withColumn("usable", is_usable_brand()), table_path, quarantine_path
    )


def load_delimited(
    lines: DataFrame, layout: LineLayout, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load ratings, holdout or interaction lines. Returns every line's ``status`` and fields."""
    return _load(ingest.classify_delimited(lines, layout), table_path, quarantine_path)


def load_pairs(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load pair lines into a table of distinct unordered pairs: ``id_a, id_b, n_lines``."""
    classified = ingest.classify_delimited(lines, layouts.PAIRS)
    classified = materialize(ingest.clear_valid_raw_lines(classified))
    pairs = (
        normalized(classified)
        .groupBy(*PAIR_COLUMNS)
        .count()
        .withColumnRenamed("count", "n_lines")
    )
    return _write_table_and_quarantine(pairs, table_path, classified, quarantine_path)


def publish_valid_files(
    lines: DataFrame, layout: LineLayout, table_path: str
) -> DataFrame:
    """Publish rows from files with no malformed lines. Returns each file's validation result."""
    classified = materialize(ingest.classify_delimited(lines, layout).drop("raw_line"))
    validation_results = materialize(ingest.summarize_file_validation(classified))
    rejected_files = validation_results.where("NOT accepted").select("file_name")
    valid_rows = skew_join(
        classified.where("status = 'ok'"), rejected_files, "file_name", "left_anti"
    )
    write_table(valid_rows.drop("status"), table_path)
    return validation_results


def _load(classified: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    classified = materialize(ingest.clear_valid_raw_lines(classified))
    valid_rows = classified.where("status = 'ok'").drop("status", "raw_line")
    _write_table_and_quarantine(valid_rows, table_path, classified, quarantine_path)
    return classified.drop("raw_line")


def _write_table_and_quarantine(
    valid_rows: DataFrame, table_path: str, classified: DataFrame, quarantine_path: str
) -> DataFrame:
    malformed = classified.where("status = 'bad'").select(
        "file_name", "line_no", "raw_line"
    )
    table, _ = run_concurrently(
        valid_rows.sparkSession,
        partial(write_table, valid_rows, table_path),
        partial(write_table, malformed, quarantine_path),
    )
    return table
