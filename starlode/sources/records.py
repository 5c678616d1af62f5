"""Reassemble CSV records that contain quoted line breaks, including across file splits.

Whether a line starts inside quotes depends on all preceding lines, but no task reads a whole file.
Only *boundary* lines matter: those that could open or close a multiline record. They alternate
between opening and closing, except that a boundary that cannot open a record always *resets* the
state to unquoted. A boundary therefore opens a record if its position since the last reset is odd.
Each split counts its own boundaries, and a prefix scan over one row per split propagates the count
across splits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    regexp_replace,
    row_number,
    struct,
)

from starlode.scratch import materialize
from starlode.sources.layouts import QuotedCsvLayout

_SPLIT_KEYS = ["file_name", "split_start"]


def assemble_multiline_records(lines: DataFrame, layout: QuotedCsvLayout) -> DataFrame:
    """Return one ``file_name, line_no, line_in_file, raw_line`` row per record, of any length.

    ``lines`` must have those columns plus ``split_start``, and be split on line feeds only. Each
    record keeps the line numbers of its first line. A line whose quote is never closed is returned
    unmerged.
    """
    span_lines = materialize(_find_multiline_spans(lines, layout)).selectExpr(
        "opened", "explode(sequence(opened, closed)) AS line_no"
    )
    concat_sql = r"array_join(sort_array(collect_list(struct(line_no, raw_line))).raw_line, '\n')"
    merged = (
        lines.join(span_lines, "line_no")
        .groupBy("file_name", "opened")
        .agg(
            F.min("line_in_file").alias("line_in_file"),
            expr(f"{concat_sql} AS raw_line"),
        )
        .withColumnRenamed("opened", "line_no")
    )
    records = (
        lines.drop("split_start")
        .join(span_lines, "line_no", "left_anti")
        .unionByName(merged)
    )
    return records.withColumn("raw_line", regexp_replace("raw_line", r"\r\z", ""))


def _find_multiline_spans(lines: DataFrame, layout: QuotedCsvLayout) -> DataFrame:
    """Return the first and last ``line_no`` of each multiline record as ``opened, closed``."""
    line = col("raw_line")
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    boundaries = materialize(
        lines.where(line.contains('"'))
        .withColumns(
            {"opens": layout.opens_record(line), "closes": layout.closes_record(line)}
        )
        .where("opens OR closes")
        .select(
            *_SPLIT_KEYS, "line_no", "opens", struct("line_no", "closes").alias("mark")
        )
        .withColumn("number", row_number().over(split_window))
        .withColumn("reset", F.max(expr("if(opens, NULL, number)")).over(split_window))
        .withColumn("next", lead("mark").over(split_window))
    )

    file_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_offsets = (
        boundaries.groupBy(*_SPLIT_KEYS)
        .agg(
            count("*").alias("n"),
            F.max("reset").alias("reset"),
            F.min("mark").alias("first"),
        )
        .withColumn("n_before", coalesce(F.sum("n").over(preceding_splits), lit(0)))
        .withColumn(
            "reset_before", F.max(expr("n_before + reset")).over(preceding_splits)
        )
        .withColumn("next_split", lead("first").over(file_window))
        .selectExpr(
            *_SPLIT_KEYS, "n_before - coalesce(reset_before, 0) AS carry", "next_split"
        )
    )
    return (
        boundaries.join(split_offsets, _SPLIT_KEYS)
        .where("coalesce(number - reset, number + carry) % 2 = 1")
        .selectExpr("line_no AS opened", "coalesce(next, next_split) AS closer")
        .where("closer.closes")
        .selectExpr("opened", "closer.line_no AS closed")
    )
