"""Vectorised tokenisation and token hashing for batches of texts, directly on Arrow buffers."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlode.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_IS_TERM_BYTE = np.array(
    [b > 127 or chr(b) in string.ascii_letters + string.digits for b in range(256)]
)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokens as byte ranges ``starts, ends`` in ``data``, in order, with ``counts`` per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = to_byte_buffers(texts)
        return cls._runs(data, offsets, ~is_space(data))

    @classmethod
    def terms_of(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and split them on whitespace and punctuation."""
        data, offsets = to_byte_buffers(pc.utf8_lower(texts))
        token_mask = _IS_TERM_BYTE[data]
        # Also split on U+0080 to U+00BF and U+2000 to U+207F: typographic spaces, quotes and dashes.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero(data == 0xE2)
        three_byte = three_byte[data[np.minimum(three_byte + 1, len(data) - 1)] <= 0x81]
        delimiter_idx = np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
        token_mask[delimiter_idx[delimiter_idx < len(data)]] = False
        return cls._runs(data, offsets, token_mask)

    @classmethod
    def search_terms_of(cls, texts: pa.Array) -> "Words":
        """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
        data, offsets = to_byte_buffers(pc.ascii_lower(texts))
        return cls._runs(data, offsets, _IS_TERM_BYTE[data])

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
    ) -> "Words":
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
        continues_token[offsets] = False
        starts = np.flatnonzero(token_mask & ~continues_token[:-1])
        ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all its bytes."""
        lanes = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        state = lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        state += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_lanes = (lengths[long_idx] - 1) // 8
        token_idx = np.repeat(long_idx, n_tail_lanes)
        byte_offsets = 8 * concat_ranges(1, n_tail_lanes)
        tail_lanes = lanes[self.starts[token_idx] + byte_offsets]
        tail_lanes &= _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - byte_offsets, 8)]
        state[long_idx] += segment_sums(
            mix64(tail_lanes + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            n_tail_lanes,
        )
        return mix64(state)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-token shingles and the shingle count per text.

        A text shorter than ``width`` has one shingle of all its tokens; one without tokens has none.
        """
        padding = width - 1
        offsets = lengths_to_offsets(self.counts + padding)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        n_shingles = np.maximum(self.counts - padding, self.counts > 0)
        return (
            window_hashes(padded, width)[concat_ranges(offsets[:-1], n_shingles)],
            n_shingles,
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    state = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        state *= GOLDEN_GAMMA
        state += hashes[offset : offset + n_windows]
    return mix64(state)
