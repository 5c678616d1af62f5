"""File format conventions shared by readers and writers."""

import re

# Use RFC 4180 quoting and preserve whitespace so that strings round-trip unchanged.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def natural_order(name: str) -> tuple[list[str | int], str]:
    """Return a natural sort key for a file name, so ``part-99999`` sorts before ``part-100000``."""
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if i % 2 else token for i, token in enumerate(tokens)], name
