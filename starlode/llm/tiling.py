"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS, _BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` tokens at ``item_start`` in the item and ``text_start`` in the text."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int | None], min_match_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match of at least ``min_match_length`` unmarked tokens as a tile.

    Ties are broken by earliest position in the item, then in the text. ``None`` in the text never
    matches. The search length starts high and is halved whenever no match is that long, so long
    tiles are marked without first enumerating their many short fragments.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(min_match_length, len(item))
    while True:
        matches = list(_find_maximal_matches(item, text, search_length))
        if not matches:
            if search_length == min_match_length:
                return tiles
            search_length = max(min_match_length, search_length // 2)
        max_length = max((match.length for match in matches), default=0)
        for match in (match for match in matches if match.length == max_length):
            item_slice = slice(match.item_start, match.item_start + max_length)
            text_slice = slice(match.text_start, match.text_start + max_length)
            if None not in item[item_slice] and None not in text[text_slice]:
                item[item_slice] = text[text_slice] = [None] * max_length
                tiles.append(match)


def _find_maximal_matches(item: list, text: list, search_length: int) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked tokens that cannot be extended either way."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(text, search_length):
        starts_by_hash[window_hash].append(start)
    for i, window_hash in _rolling_hashes(item, search_length):
        for j in starts_by_hash.get(window_hash, ()):
            if i and j and item[i - 1] is not None and item[i - 1] == text[j - 1]:
                continue
            length = 0
            max_length = min(len(item) - i, len(text) - j)
            while (
                length < max_length
                and item[i + length] is not None
                and item[i + length] == text[j + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(i, j, length)


def _rolling_hashes(tokens: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``width`` unmarked tokens."""
    outgoing_factor = pow(_BASE, width, _MODULUS)
    window_hash = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = tokens[i - width] * outgoing_factor if run_length > width else 0
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= width:
            yield i - width + 1, window_hash
