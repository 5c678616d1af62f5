"""Parsing and validation of raw lines with the columns ``file_name, line_no, raw_line``."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    lit,
    trim,
    when,
)

from starlode.functions import json_values
from starlode.scratch import materialize
from starlode.sources.layouts import LineLayout

# Each feed's optional fields, mapped to the JSON type they must have when present.
REVIEW_JSON_FIELDS = {"asin": "string", "overall": "number"}
METADATA_JSON_FIELDS = {"asin": "string", "brand": "string"}

_COLUMN_TYPES = {"string": "string", "number": "double", "boolean": "boolean"}


def classify_json(lines: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Add ``status`` (``ok``, ``blank`` or ``bad``) and the expected fields. Supports streaming.

    A line is ok if it is a single JSON object whose expected fields have the right type, are null
    or are absent. For all other lines, the fields are null.
    """
    fields = col("_fields")
    type_checks = [
        json_values.json_kind(fields[name]).isin(json_type, "null")
        for name, json_type in expected_types.items()
    ]
    status = (
        when(trim("raw_line") == "", "blank")
        .when(reduce(and_, type_checks, fields.isNotNull()), "ok")
        .otherwise("bad")
    )
    typed_columns = {
        name: when(
            col("status") == "ok", fields[name].try_cast(_COLUMN_TYPES[json_type])
        )
        for name, json_type in expected_types.items()
    }
    parsed = _with_object_fields(lines).withColumn("status", status)
    return parsed.withColumns(typed_columns).drop("_fields")


def describe_json_fields(lines: DataFrame, group_by: str = "feed") -> DataFrame:
    """Count lines per ``group_by`` value, top-level field and JSON type.

    ``merged_type`` is the common type for all of a field's values: integers mixed with doubles
    widen to ``double``; any other mix, or a field that is always null, falls back to ``string``.
    """
    value = col("value")
    is_integer = json_values.is_integer_literal(
        value, col("raw_line"), col("field_name")
    )
    json_type = (
        when(col("kind") != "number", col("kind"))
        .when(is_integer, "integer")
        .otherwise("double")
    )
    # With a plain explode, Spark would parse each line again to filter out those without fields.
    counts = (
        _with_object_fields(lines)
        .select(
            group_by, "raw_line", explode_outer("_fields").alias("field_name", "value")
        )
        .withColumn("kind", json_values.json_kind(value))
        .groupBy(group_by, "field_name", json_type.alias("json_type"))
        .agg(count("*").alias("n_lines"))
        .where("field_name IS NOT NULL")
    )
    observed_types = collect_set(expr("nullif(json_type, 'null')"))
    merged_type = expr("""CASE WHEN size(seen) = 1 THEN seen[0]
                WHEN sort_array(seen) = array('double', 'integer') THEN 'double'
                ELSE 'string' END""")
    return (
        counts.withColumn(
            "seen", observed_types.over(Window.partitionBy(group_by, "field_name"))
        )
        .withColumn("merged_type", merged_type)
        .drop("seen")
    )


def classify_delimited(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Add ``status`` (``header``, ``ok`` or ``bad``) and the layout's fields, null unless ok."""
    parts = col("_parts")
    status = (
        when(col("_is_header"), "header")
        .when(layout.is_well_formed(parts), "ok")
        .otherwise("bad")
    )
    field_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in layout.names
    )
    return (
        _with_header_flag(lines, layout)
        .withColumn("_parts", layout.split("raw_line"))
        .withColumns(layout.values(parts))
        .withColumn("status", status)
        .selectExpr(*lines.columns, "status", *field_exprs)
    )


def clear_valid_raw_lines(classified: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null except on bad lines, which need it for quarantine."""
    return classified.withColumn("raw_line", expr("if(status = 'bad', raw_line, NULL)"))


def summarize_file_validation(classified: DataFrame) -> DataFrame:
    """Return each file's line counts, first bad line and ``accepted`` flag."""
    return classified.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(status = 'header') AS n_headers"),
        expr("count_if(status = 'bad') AS n_bad"),
        expr("min(line_no) FILTER (WHERE status = 'bad') AS first_bad_line"),
        expr("count_if(status = 'bad') = 0 AS accepted"),
    )


def _with_object_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("_framed", json_values.parse_with_sentinel("raw_line"))
        .withColumn("_fields", json_values.extract_object_fields("_framed", "raw_line"))
        .drop("_framed")
    )


def _with_header_flag(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Flag the header on line 1 and, if the layout allows them, its repeats in the same file.

    Headers are materialized first so that Spark knows their size and broadcasts them if they fit.
    Otherwise, having the line text in the join key distributes even one huge file across all tasks.
    """
    if not layout.header_repeats:
        return lines.withColumn(
            "_is_header", lit(layout.has_header) & (col("line_no") == 1)
        )
    headers = lines.where("line_no = 1").selectExpr(
        "file_name", "raw_line", "true AS _is_header"
    )
    return lines.join(materialize(headers), ["file_name", "raw_line"], "left")
