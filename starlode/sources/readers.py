"""Readers for review, product metadata, interaction, rating and pair files.

A path may be a file, a directory or a glob.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starlode.scratch import materialize, materialize_with_metrics, release
from starlode.session import create_local_df
from starlode.sources import layouts
from starlode.sources.formats import natural_order
from starlode.sources.layouts import Field, LineLayout, QuotedCsvLayout
from starlode.sources.records import assemble_multiline_records

REVIEW_SCHEMA = "asin string, overall double"
AUTHORED_REVIEW_SCHEMA = f"{REVIEW_SCHEMA}, reviewer_id string, review_time timestamp"
METADATA_SCHEMA = "asin string, brand string"


class MalformedLineError(ValueError):
    """Raised when an input line does not match the file's layout."""

    def __init__(self, file_name: str, number: int, expected: str, line: str):
        super().__init__(
            f"{file_name}, line {number}: expected {expected}, found {line!r}"
        )
        self.line = line


def read_json_lines(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read JSON Lines, failing on malformed lines. Without ``schema``, an extra pass infers it."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read ``asin, overall`` from JSON Lines review files."""
    return read_json_lines(spark, path, REVIEW_SCHEMA)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read ``asin, brand`` from JSON Lines product metadata files."""
    return read_json_lines(spark, path, METADATA_SCHEMA)


def read_interactions(
    spark: SparkSession, path: str, *, id_type: str = "string"
) -> DataFrame:
    """Read ``user_id, item_id`` from three- or four-field CSV files with a header.

    The IDs are the first two fields. Fields may be quoted, and empty fields become null. Even a
    single file can be read in parallel.
    """
    layout = QuotedCsvLayout((Field("user_id", id_type), Field("item_id", id_type)))
    return read_unordered(spark, path, layout)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no, user_id, item_id, rating, ts`` from four-field CSV files with a header."""
    return read_strictly(spark, path, layouts.RATINGS)


def read_holdout(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id, item_id, rating`` from three-field CSV files with a header."""
    return read_unordered(spark, path, layouts.HOLDOUT)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id_a, id_b`` from ``a, b, score`` lines, ignoring the score."""
    return read_unordered(spark, path, layouts.SCORED_PAIRS).select("id_a", "id_b")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, raw_line`` for the ingest jobs."""
    lines = materialize(_scan_text(spark, path))
    numbered = _add_line_numbers(lines, _splits(lines))
    return numbered.selectExpr("file_name", "line_in_file AS line_no", "raw_line")


def read_unordered(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read like :func:`read_strictly` but omit ``line_no``, for jobs that ignore line order.

    Malformed lines are counted during materialization. Line numbers are computed only to report a
    malformed line or to reassemble multiline records.
    """
    in_header_split = f"{layout.has_header} AND split_start = 0"
    is_quoted = isinstance(layout, QuotedCsvLayout)
    opens_record = layout.opens_record(col("malformed")) if is_quoted else lit(False)
    lines, metrics = materialize_with_metrics(
        _parse_lines(_scan_text(spark, path), layout).select(
            *layout.names,
            expr("malformed IS NOT NULL AS is_malformed"),
            opens_record.alias("opens"),
            expr(f"if({in_header_split}, file_name, NULL) AS file_name"),
            expr(f"if({in_header_split}, counter, NULL) AS counter"),
        ),
        n_malformed="count_if(is_malformed)",
        n_opening="count_if(opens)",
    )
    headers = (
        lines.where("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.min("counter").alias("counter"),
            expr("min_by(is_malformed, counter) AS is_odd"),
        )
    )
    n_headers = (
        dict(headers.groupBy("is_odd").count().collect())
        if metrics["n_malformed"]
        else {}
    )
    if metrics["n_opening"] or metrics["n_malformed"] > n_headers.get(True, 0):
        release(lines)
        fallback_reader = _read_multiline if metrics["n_opening"] else read_strictly
        return fallback_reader(spark, path, layout).select(*layout.names)

    records = lines.where("NOT is_malformed")
    if layout.has_header and n_headers.keys() != {True}:
        # A header that parses as a valid record can only be identified by its position.
        first_split_rows = records.where("counter IS NOT NULL").join(
            headers, "counter", "left_anti"
        )
        records = records.where("counter IS NULL").unionByName(first_split_rows)
    return records.select(*layout.names)


def read_strictly(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read delimited files as typed rows; raise :class:`MalformedLineError` on the first bad line.

    Empty fields become null. ``line_no`` continues across files, ordered by file name.
    """
    lines = materialize(_parse_lines(_scan_text(spark, path), layout))
    is_header = f"{layout.has_header} AND split_start = 0 AND min_by(isnotnull(malformed), counter)"
    splits = _splits(lines, expr(f"count(malformed) - int({is_header}) AS n_suspects"))
    numbered = _add_line_numbers(lines, splits)
    records = numbered.where("line_in_file > 1") if layout.has_header else numbered
    if any(split.n_suspects for split in splits):
        _raise_on_malformed_line(records, numbered.where("line_in_file = 1"), layout)
    return records.where("malformed IS NULL").select("line_no", *layout.names)


def _raise_on_malformed_line(
    records: DataFrame, headers: DataFrame, layout: LineLayout
) -> None:
    malformed_rows = records.where("malformed IS NOT NULL")
    if layout.header_repeats:
        malformed_rows = malformed_rows.join(
            headers, ["file_name", "malformed"], "left_anti"
        )
    row = malformed_rows.orderBy("line_no").first()
    if row:
        expected = layout.separator.join(layout.names)
        raise MalformedLineError(
            row.file_name, row.line_in_file, expected, row.malformed
        )


def _parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Replace ``raw_line`` with its parsed fields, keeping invalid lines in ``malformed``."""
    parts = col("parts")
    malformed = when(~layout.is_well_formed(parts, allow_empty=True), col("raw_line"))
    return (
        lines.withColumn("parts", layout.split("raw_line"))
        .withColumns(layout.values(parts))
        .withColumn("malformed", malformed)
        .drop("parts", "raw_line")
    )


def _read_multiline(
    spark: SparkSession, path: str, layout: QuotedCsvLayout
) -> DataFrame:
    lines = materialize(_scan_text(spark, path, lineSep="\n"))
    assembled = assemble_multiline_records(
        _add_line_numbers(lines, _splits(lines)), layout
    )
    records = materialize(
        _parse_lines(assembled, layout).where(
            f"line_in_file > {int(layout.has_header)}"
        )
    )
    release(lines)
    _raise_on_malformed_line(records, records.limit(0), layout)
    return records.select(*layout.names)


def _scan_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    return spark.read.text(path, **options).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS counter",
        "value AS raw_line",
    )


def _splits(lines: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row per file split, in read order. This is no larger than Spark's split list."""
    split_stats = lines.groupBy("file_name", "split_start").agg(
        expr("min(counter) AS first_counter"), expr("count(*) AS n_lines"), *extra_aggs
    )
    return sorted(
        split_stats.collect(), key=lambda s: (natural_order(s.file_name), s.split_start)
    )


def _add_line_numbers(lines: DataFrame, splits: list[Row]) -> DataFrame:
    """Add ``line_no`` and ``line_in_file`` without a shuffle or a whole-file read.

    The materialized counter is consecutive within a split, so it only needs to be offset by the
    number of lines in preceding splits.
    """
    global_offsets, file_offsets = [], []
    total_lines, lines_per_file = 0, Counter()
    for split in splits:
        global_offsets.append(total_lines + 1 - split.first_counter)
        file_offsets.append(lines_per_file[split.file_name] + 1 - split.first_counter)
        total_lines += split.n_lines
        lines_per_file[split.file_name] += split.n_lines
    offsets = create_local_df(
        lines.sparkSession,
        "file_name string, split_start bigint, overall bigint, in_file bigint",
        file_name=[split.file_name for split in splits],
        split_start=[split.split_start for split in splits],
        overall=global_offsets,
        in_file=file_offsets,
    )
    return (
        lines.join(offsets, ["file_name", "split_start"])
        .selectExpr(
            "*", "counter + overall AS line_no", "counter + in_file AS line_in_file"
        )
        .drop("counter", "overall", "in_file")
    )
