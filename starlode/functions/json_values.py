"""Strict JSON parsing that preserves the type of each value.

``from_json`` silently coerces types, for example numbers to strings. Variant values keep their
original type, which makes it possible to detect fields that do not match the expected schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    schema_of_variant,
    substring_index,
    when,
)

_LARGEST_BIGINT = float(2**63)


def parse_with_sentinel(line_col: str) -> Column:
    """Parse a line as the first element of a JSON array, with the line's hash as a sentinel.

    Spark stops parsing after one value and ignores trailing content. A line cannot contain its own
    hash, so the sentinel is the second element only if the line is exactly one JSON value.
    """
    return expr(
        f"try_parse_json(concat('[', {line_col}, ',', xxhash64({line_col}), ']'))"
    )


def extract_object_fields(parsed_col: str, line_col: str) -> Column:
    """Extract a map of top-level fields from the result of :func:`parse_with_sentinel`.

    Returns null unless the line is exactly one JSON object.
    """
    return expr(
        f"""CASE WHEN try_variant_get({parsed_col}, '$[1]', 'bigint') = xxhash64({line_col})
            THEN try_variant_get({parsed_col}, '$[0]', 'map<string, variant>') END"""
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant value.

    One of ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``. Missing values
    are also reported as ``null``.
    """
    spark_type = coalesce(schema_of_variant(value), lit("VOID"))
    json_types = expr("""map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean',
               'ARRAY', 'array', 'OBJECT', 'object')""")
    return coalesce(json_types[substring_index(spark_type, "<", 1)], lit("number"))


def is_integer_literal(value: Column, line: Column, field_name: Column) -> Column:
    """Check whether a top-level numeric field was written without a fraction or exponent.

    Parsing loses this information only for numbers beyond 64 bits, so those lines are reparsed.
    """
    raw_literal = from_json(line, "map<string, string>")[field_name]
    return (
        when(schema_of_variant(value) == "BIGINT", True)
        .when(F.abs(value.try_cast("double")) < _LARGEST_BIGINT, False)
        .otherwise(raw_literal.rlike(r"\A-?[0-9]+\z"))
    )
