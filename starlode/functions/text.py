"""Parsing and formatting of text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    sort_array,
    when,
)

# Placeholders that catalogue feeds use for an unknown brand. Matched exactly.
MISSING_BRANDS = ("", "null")


def is_usable_brand(brand_col: str = "brand") -> Column:
    """Check that a brand is neither null nor a placeholder. Never returns null."""
    return coalesce(~col(brand_col).isin(*MISSING_BRANDS), lit(False))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign. Returns null for other text or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def itemset_label(items_col: str = "items") -> Column:
    """Format an array of ids like ``('10', '2', 'a')``, sorted as strings and not escaped."""
    ids = sort_array(col(items_col).cast("array<string>"))
    return concat(lit("('"), array_join(ids, "', '"), lit("')"))
