r"""Vectorized pre-tokenization of a batch of texts for a byte-level BPE tokenizer.

The tokenizer splits on this pattern, and merges never cross a split:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a split occurs before a character depends only on the classes of the surrounding
characters, so a few array comparisons find every boundary.
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starlode.llm.arrays import concat_ranges
from starlode.llm.words import from_byte_buffers, to_byte_buffers

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

# Suffixes that form a separate pre-token together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pre_tokenize(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of all pre-tokens and the pre-token count per text.

    Texts must be valid UTF-8 and non-null. Every occurrence of one of the ``special_tokens`` is a
    single pre-token, and the segments between them are split as independent texts.
    """
    data, offsets = to_byte_buffers(texts)
    joined_text = data.tobytes().decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_offsets = np.searchsorted(char_byte_offsets, offsets)

    starts, ends = _find_special_tokens(joined_text, text_offsets, special_tokens)
    is_segment_boundary = np.zeros(len(code_points) + 1, bool)
    is_segment_boundary[np.concatenate([text_offsets, starts, ends])] = True
    is_split = _token_boundary_mask(code_points, is_segment_boundary)
    is_split[concat_ranges(starts + 1, ends - starts - 1)] = False
    splits = np.flatnonzero(is_split)
    return from_byte_buffers(data, char_byte_offsets[splits]), np.diff(
        np.searchsorted(splits, text_offsets)
    )


def _find_special_tokens(
    joined_text: str, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching."""
    present = sorted(
        (token for token in special_tokens if token in joined_text),
        key=len,
        reverse=True,
    )
    pattern = re.compile("|".join(map(re.escape, present)))
    text_ranges = pairwise(text_offsets.tolist()) if present else ()
    spans = [
        match.span()
        for bounds in text_ranges
        for match in pattern.finditer(joined_text, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _token_boundary_mask(
    code_points: np.ndarray, is_segment_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the pattern splits, given the segment boundaries."""
    classes = _classify_code_points(code_points)
    is_split = is_segment_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it joins the next token.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
    )
    is_split[last_spaces] = True
    is_split[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(contraction)] = True
    return is_split


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        _classify_code_point(point) for point in distinct_points.tolist()
    ]
    return lookup[code_points]


@cache
def _classify_code_point(point: int) -> int:
    """Classify with the library's pre-tokenizer, whose Unicode tables may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in _CLASS_EXAMPLES.items()
        if len(split(example + chr(point))) == 1
    )
    return next(matches, _SPACE)
