"""Batched serialisation for shuffling rows and numeric data between blocks.

Spark's shuffle format uses eight bytes per field, and its compression is ineffective on numeric
data. A *bundle* packs many rows into one shuffle row in columnar form, with bytes of equal
significance grouped into byte planes. The encoding is lossless.

This module is pickled by value because executors do not have the package installed.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession

from starlode.operators.skew import slice_rows

register_pickle_by_value(sys.modules[__name__])

BUNDLE_DDL = "block int, n_bytes long, content binary"
BUNDLE_ARROW_SCHEMA = pa.schema(
    [("block", pa.int32()), ("n_bytes", pa.int64()), ("content", pa.binary())]
)

# Minimum and maximum block size, as multiples of the join slice size.
SMALLEST_BLOCK, LARGEST_BLOCK = 16, 1024

# A task buffers this many bytes of rows before splitting them by block.
_SERIALIZE_BATCH_BYTES = 16 << 20

# Arrow aligns every column to this many bytes.
_ALIGNMENT = 8


def choose_block_ids(spark: SparkSession, n_rows: int) -> list[int]:
    """Return ids for enough blocks to keep the cores busy and fit each block in a task's memory.

    The ids hash to distinct partitions, so no task receives two blocks.
    """
    n_slices = max(n_rows, 1) / slice_rows(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(n_slices / LARGEST_BLOCK, min(n_slices / SMALLEST_BLOCK, n_cores))
    )
    candidate_ids = spark.range(32 * n_blocks, numPartitions=1).selectExpr(
        "int(id) AS label", f"pmod(hash(int(id)), {n_blocks}) AS bucket"
    )
    return sorted(
        block_id
        for _, block_id in candidate_ids.groupBy("bucket").min("label").collect()
    )


def pack_bundles(df: DataFrame, n_blocks: int) -> DataFrame:
    """Serialise rows into :data:`BUNDLE_DDL` bundles, partitioned by the integer column ``block``."""
    return df.mapInArrow(_serialize_by_block, BUNDLE_DDL).repartition(n_blocks, "block")


def _serialize_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in runs(batches, lambda batch: batch.nbytes, _SERIALIZE_BATCH_BYTES):
        table = pa.Table.from_batches(chunk).combine_chunks()
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        block_ids, starts = np.unique(
            table["block"].to_numpy()[order], return_index=True
        )
        groups = zip(block_ids, np.split(order, starts[1:]))
        yield pa.RecordBatch.from_pylist(
            [make_bundle_row(block, table.take(idx)) for block, idx in groups],
            BUNDLE_ARROW_SCHEMA,
        )


def runs(
    items: Iterable, size: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its total size reaches ``target_size``."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += size(item)
        if total_size >= target_size:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk


def make_bundle_row(block: int, table: pa.Table) -> dict[str, Any]:
    """Serialise ``table`` into a single :data:`BUNDLE_DDL` row destined for ``block``."""
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, table.schema) as writer:
        writer.write_table(table)
    data = stream.getvalue()
    return {
        "block": int(block),
        "n_bytes": len(data),
        "content": compress_byte_planes(data, _ALIGNMENT),
    }


def opened(bundle: dict[str, Any]) -> pa.Table:
    """Deserialise a bundle into an Arrow table."""
    return pa.ipc.open_stream(
        decompress_byte_planes(bundle["content"], bundle["n_bytes"], _ALIGNMENT)
    ).read_all()


def compress_byte_planes(data: bytes | pa.Buffer, width: int) -> bytes:
    """Compress each byte plane of ``width``-byte values; return the raw bytes if that saves nothing."""
    planes = np.frombuffer(data, np.uint8).reshape(-1, width).T
    compressed = b"".join(
        pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes
    )
    return compressed if len(compressed) < len(data) else bytes(data)


def decompress_byte_planes(data: bytes, n_bytes: int, width: int) -> bytes:
    """Restore the original ``n_bytes`` bytes from the output of :func:`compress_byte_planes`."""
    if len(data) == n_bytes:
        return data
    planes = np.frombuffer(pa.decompress(data, n_bytes, "zstd"), np.uint8).reshape(
        width, -1
    )
    return np.stack(list(planes), axis=1).tobytes()
