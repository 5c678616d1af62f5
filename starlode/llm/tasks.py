"""Helpers for running NumPy code on the executors in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from starlode.llm.arrays import split_by_weight
from starlode.scratch import new_app_scoped_path
from starlode.sources.filesystem import HadoopPath

CHUNK_BYTES = 1 << 20


def split_into_chunks(texts: pa.Array, piece_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``piece_bytes`` each, without splitting any individual text."""
    return split_by_weight(pc.binary_length(texts).to_numpy() + 64, piece_bytes)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that returns one value per text. ``func`` receives nulls as empty strings."""
    ship_package(spark)

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = [
            func(texts[chunk]) for chunk in split_into_chunks(texts, piece_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return apply


def map_in_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str | StructType,
    by: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over chunks of rows sized by the column ``by``, which must not contain nulls."""
    ship_package(df.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_chunks(batch[by], piece_bytes):
                yield from func(batch[chunk])
            del batch
            release_memory()

    return df.mapInArrow(apply, schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS, so reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()


@cache
def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, so that it need not be installed there."""
    zip_buffer = io.BytesIO()
    directories = [("starlode", files("starlode"))]
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    zip_path = HadoopPath(
        spark.sparkContext, f"{new_app_scoped_path(spark, 'source')}.zip"
    )
    zip_path.write([zip_buffer.getvalue()])
    spark.sparkContext.addPyFile(str(zip_path))
