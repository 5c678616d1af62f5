"""Layouts of the delimited text feeds, parsed with column expressions over a raw line.

Lines are split at every separator, preserving empty fields. Only :class:`QuotedCsvLayout` supports
quoting.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from starlode.functions.text import parse_integer

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,\r\n]*+'


@dataclass(frozen=True)
class Field:
    """A field of a delimited line. An optional field that fails to parse is null, not an error."""

    name: str
    data_type: str
    optional: bool = False

    def parse(self, text: Column) -> Column:
        if self.data_type == "string":
            return when(text != "", text)
        return parse_integer(text, self.data_type)


@dataclass(frozen=True)
class LineLayout:
    """The schema of a feed. With ``min_fields``, extra trailing fields are allowed and ignored."""

    fields: tuple[Field, ...]
    separator: str = ","
    min_fields: int | None = None
    has_header: bool = True
    header_repeats: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def split(self, line: Column | str) -> Column:
        return F.split(line, re.escape(self.separator))

    def values(self, parts: Column) -> dict[str, Column]:
        """Parse a split line into typed columns, with null for fields that fail to parse."""
        return {
            field.name: field.parse(get(parts, i))
            for i, field in enumerate(self.fields)
        }

    def is_well_formed(self, parts: Column, *, allow_empty: bool = False) -> Column:
        """Check a split line against the layout. Requires the columns from :meth:`values`."""
        checks = [self._has_its_fields(size(parts))]
        for i, field in enumerate(self.fields):
            if not field.optional:
                is_parsed = col(field.name).isNotNull()
                checks.append(
                    is_parsed | (get(parts, i) == "") if allow_empty else is_parsed
                )
        return reduce(and_, checks)

    def _has_its_fields(self, n_fields: Column) -> Column:
        return (
            n_fields >= self.min_fields
            if self.min_fields
            else n_fields == len(self.fields)
        )


@dataclass(frozen=True)
class QuotedCsvLayout(LineLayout):
    """CSV with RFC 4180 quoting: the declared fields, then 1 to ``n_ignored`` ignored fields."""

    n_ignored: int = 2

    def split(self, line: Column | str) -> Column:
        """Split a line into unquoted fields. A misplaced or unclosed quote leaves it unsplit."""
        line = col(line) if isinstance(line, str) else line
        tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))

        def unquote(text: Column) -> Column:
            inner = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
            return when(text.startswith('"'), inner).otherwise(text)

        is_valid = self._ends_in(line, _FIELD_PATTERN)
        fast_path = when(~line.contains('"'), super().split(line))
        return fast_path.when(is_valid, transform(tokens, unquote)).otherwise(
            array(line)
        )

    def opens_record(self, line: Column) -> Column:
        """Check if a line leaves a quote open as a record's first line, but not as a later line."""
        return self._ends_in(line, _UNCLOSED_FIELD_PATTERN) & ~self._ends_in(
            _prepend_quote(line), _UNCLOSED_FIELD_PATTERN
        )

    def closes_record(self, line: Column) -> Column:
        """Check if a line that starts inside a quoted field ends its record."""
        return self._ends_in(_prepend_quote(line), rf"(?:{_FIELD_PATTERN})\r?")

    def _ends_in(self, line: Column, end_pattern: str) -> Column:
        max_fields = len(self.fields) + self.n_ignored
        return line.rlike(
            rf"\A(?:(?:{_FIELD_PATTERN}),){{0,{max_fields}}}(?:{end_pattern})\z"
        )

    def _has_its_fields(self, n_fields: Column) -> Column:
        return n_fields.between(len(self.fields) + 1, len(self.fields) + self.n_ignored)


def _prepend_quote(line: Column) -> Column:
    return concat(lit('"'), line)


_RATING_FIELDS = (
    Field("user_id", "bigint"),
    Field("item_id", "bigint"),
    Field("rating", "int"),
)

RATINGS = LineLayout(
    (*_RATING_FIELDS, Field("ts", "bigint", optional=True)), header_repeats=True
)
HOLDOUT = LineLayout(_RATING_FIELDS, header_repeats=True)
INTERACTIONS = LineLayout(
    (Field("user_id", "string"), Field("item_id", "string")), min_fields=3
)
PAIRS = LineLayout(
    (Field("id_a", "bigint"), Field("id_b", "bigint")),
    separator=", ",
    min_fields=2,
    has_header=False,
)
SCORED_PAIRS = LineLayout(
    (*PAIRS.fields, Field("score", "string", optional=True)),
    separator=", ",
    has_header=False,
)
