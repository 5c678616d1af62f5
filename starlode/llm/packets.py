"""Packs many rows of small integers into each shuffle row, at about two bytes per value.

Shuffling each n-gram as its own row would take about ten times the space of its last word.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starlode.llm.arrays import lengths_to_offsets, run_start_mask
from starlode.llm.words import from_byte_buffers, to_byte_buffers

# Values per chunk, chosen so that a chunk and its temporaries fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def pack(
    columns: Sequence[np.ndarray], packet_starts: Sequence[int] = (0,)
) -> pa.Array:
    """Encode rows of non-negative integers as base-128 varints, split at rows ``packet_starts``."""
    width, n_rows = len(columns), len(columns[0])
    chunks = [np.empty(0, np.uint8)]
    row_offsets = np.zeros(n_rows + 1, int)
    step = _CHUNK_SIZE // width
    for start in range(0, n_rows, step):
        rows = np.column_stack([column[start : start + step] for column in columns])
        chunk, offsets = _encode_varints(rows.ravel())
        chunks.append(chunk)
        row_offsets[start + 1 : start + 1 + step] = (
            row_offsets[start] + offsets[width::width]
        )
    return from_byte_buffers(
        np.concatenate(chunks),
        row_offsets[np.append(packet_starts, n_rows).astype(int)],
    )


def unpack(packets: pa.Array, width: int) -> np.ndarray:
    """Decode the rows of all packets, in order, into an array of shape ``(width, n_rows)``."""
    data, _ = to_byte_buffers(packets)
    offsets = np.flatnonzero(np.append(True, data <= 0x7F))
    step = _CHUNK_SIZE // width
    columns = np.empty((width, (len(offsets) - 1) // width), np.int64)
    for start in range(0, columns.shape[1], step):
        values = _decode_varints(
            data, offsets[width * start : width * (start + step) + 1]
        )
        columns[:, start : start + step] = values.reshape(-1, width).T
    return columns


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as little-endian varints and return the bytes and their offsets."""
    values = values.astype(np.min_scalar_type(max_value := int(values.max())))
    shifts = range(0, max(max_value.bit_length(), 1), 7)
    sizes = np.ones(len(values), np.uint8)
    for shift in shifts[1:]:
        sizes += values >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1] + len(shifts), np.uint8)
    # Write high bytes first: writes past a short varint are overwritten by later values' low bytes.
    for shift in reversed(shifts):
        shifted = values >> shift
        data[shift // 7 :][offsets[:-1]] = shifted.astype(np.uint8) | (
            shifted > 0x7F
        ) * np.uint8(0x80)
    return data[: offsets[-1]], offsets


def _decode_varints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the varints between ``offsets``, reading each at the maximum size and then masking."""
    sizes = np.diff(offsets)
    values = np.zeros(
        len(sizes), np.uint32 if (max_size := int(sizes.max())) <= 4 else np.uint64
    )
    for byte_index in reversed(range(max_size)):
        values <<= 7
        values |= data[byte_index:].take(offsets[:-1], mode="clip") & 0x7F
    return values & (1 << 7 * sizes.astype(values.dtype)) - 1


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by destination, and each group's start index and destination."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    sort_order = np.argsort(downcast, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(downcast[sort_order]))
    return sort_order, group_starts, destinations[sort_order[group_starts]]
