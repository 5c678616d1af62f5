"""Embedding compression by product quantisation (Jégou, Douze and Schmid, 2011).

Components are quantised to integers, each vector is split into equal-length subvectors, and each
subvector is encoded as the index of the nearest centroid in its subspace's codebook. Distances use
exact matrix products (:mod:`starlode.llm.limbs`), so codes are independent of both partitioning
and the BLAS implementation.

Codebooks are trained with k-means on all vectors. In each iteration, every task sums its
subvectors per centroid, so only partial sums the size of the codebooks are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, expr, struct

from starlode.llm.arrays import list_array
from starlode.llm.limbs import exact_matmul
from starlode.llm.tasks import ship_package
from starlode.llm.words import from_byte_buffers, to_byte_buffers
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize, materialize_with_metrics, release

# Caps the number of components or distances that a task processes at once.
_MAX_VALUES_PER_BATCH = 1 << 19

# Just under 2^63, leaving headroom for rounding error.
_MAX_SQUARED_ERROR = 9.2e18


@dataclass(frozen=True)
class Quantization:
    """Quantiser settings. A component x maps to ``floor(scale * x)``; a code has ``n_parts`` bytes."""

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if min(self.n_parts, self.scale) < 1 or not 1 <= self.n_entries <= 256:
            raise ValueError(
                "n_parts and scale must be positive, and n_entries from 1 to 256"
            )


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantiser with integer ``codebooks`` indexed by subspace, centroid and dimension.

    Inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows whose vector is null
    or contains a null, NaN or infinity are dropped. Vectors are zero-padded to the length of the
    longest, rounded up to a multiple of ``n_parts``. Rows are not deduplicated. A vector whose
    squared distances could overflow 64 bits raises an error rather than producing a wrong code.
    """

    settings: Quantization
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, settings: Quantization = Quantization()
    ) -> "ProductQuantizer":
        """Run ``n_rounds`` k-means iterations, initialised from the vectors with the smallest ids.

        Null ids sort last, and ties are broken by embedding. With fewer than ``n_entries`` vectors
        there is one centroid per vector, so none for an empty input. Each iteration moves a centroid
        to the mean of its subvectors, rounded down; centroids of empty clusters are unchanged.
        """
        vectors, metrics = materialize_with_metrics(
            _filter_finite_embeddings(df.select("vec_id", "embedding")),
            length="coalesce(max(size(embedding)), 0)",
        )
        subvector_dim = max(1, math.ceil(metrics["length"] / settings.n_parts))
        model = cls(settings, np.zeros((settings.n_parts, 0, subvector_dim), np.int64))
        seed_rows = vectors.orderBy(asc_nulls_last("vec_id"), "embedding").take(
            settings.n_entries
        )
        seed_vectors = pa.array(
            [row.embedding for row in seed_rows], pa.list_(pa.float64())
        )
        model = replace(model, codebooks=model._parts(seed_vectors))
        ship_package(df.sparkSession)
        for _ in range(settings.n_rounds if seed_rows else 0):
            model = model._improved(vectors.select("embedding"))
        release(vectors)
        return model

    def encode(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``vec_id``, the ``keep_cols``, the binary ``code`` and its squared ``error``.

        Ties between equidistant centroids go to the lower index.
        """
        vectors = _filter_finite_embeddings(
            df.select("vec_id", *keep_cols, "embedding")
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in self._pieces(batches):
                indexes, distances = self.nearest(self._parts(chunk["embedding"]))
                _check_overflow(distances.sum(axis=0, dtype=np.float64))
                offsets = self.settings.n_parts * np.arange(len(chunk) + 1)
                codes = from_byte_buffers(indexes.T.astype(np.uint8).ravel(), offsets)
                encoded = chunk.drop_columns("embedding").append_column("code", codes)
                yield encoded.append_column("error", pa.array(distances.sum(axis=0)))

        ship_package(df.sparkSession)
        schema = (
            vectors.drop("embedding").schema.add("code", "binary").add("error", "long")
        )
        return vectors.mapInArrow(encode_batches, schema)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Return ``vec_id, embedding`` with the vector reconstructed from each non-null ``code``."""
        n_parts, _, subvector_dim = self.codebooks.shape

        @arrow_udf("array<double>")
        def reconstruct(code: pa.Array) -> pa.Array:
            centroids = self.codebooks[
                np.arange(n_parts), to_byte_buffers(code)[0].reshape(len(code), n_parts)
            ]
            lengths = np.full(len(code), n_parts * subvector_dim)
            return list_array(centroids.ravel() / self.settings.scale, lengths)

        ship_package(codes.sparkSession)
        return codes.dropna(subset="code").select(
            "vec_id", reconstruct("code").alias("embedding")
        )

    def nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance, by subspace and vector.

        Ties go to the lower index.
        """
        dot_products = exact_matmul(subvectors, self.codebooks.swapaxes(1, 2))
        distances = (
            _squared_norms(subvectors)[:, :, None]
            - 2 * dot_products
            + _squared_norms(self.codebooks)[:, None]
        )
        return distances.argmin(axis=2), distances.min(axis=2)

    def _improved(self, vectors: DataFrame) -> "ProductQuantizer":
        sum_expr = "sum(CAST(total AS decimal(28)))"
        count_expr = "sum(n)"
        means = (
            vectors.mapInArrow(self._sums, "cell long, total long, n long")
            .groupBy("cell")
            .agg(
                expr(f"({sum_expr} - pmod({sum_expr}, {count_expr})) div {count_expr}")
            )
        )
        codebooks = self.codebooks.copy()
        for flat_index, mean in means.collect():
            codebooks.flat[flat_index] = mean
        return replace(self, codebooks=codebooks)

    def _sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's partial sum and count for each component of every assigned centroid."""
        totals, counts = np.zeros((2, *self.codebooks.shape), np.int64)
        centroid_ids = np.arange(self.codebooks.shape[1])[:, None]
        for chunk in self._pieces(batches):
            subvectors = self._parts(chunk["embedding"])
            assignments = (self.nearest(subvectors)[0][:, None] == centroid_ids).astype(
                np.int64
            )
            totals += exact_matmul(assignments, subvectors)
            counts += assignments.sum(axis=2, keepdims=True)
        used_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": used_idx,
                "total": totals.flat[used_idx],
                "n": counts.flat[used_idx],
            }
        )

    def _pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, *codebook_shape = self.codebooks.shape
        chunk_size = max(1, _MAX_VALUES_PER_BATCH // (n_parts * max(codebook_shape)))
        for batch in batches:
            yield from (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            )

    def _parts(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into integer subvectors, indexed by subspace, vector and dimension."""
        n_parts, _, subvector_dim = self.codebooks.shape
        padded_dim = n_parts * subvector_dim
        lengths = vectors.value_lengths().to_numpy()
        values = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.settings.scale
        )
        if lengths.max(initial=0) > padded_dim:
            raise ValueError(
                f"the codebooks are for vectors of at most {padded_dim} components"
            )
        matrix = np.zeros((len(vectors), padded_dim))
        matrix[np.arange(padded_dim) < lengths[:, None]] = values
        subvectors = matrix.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)
        # The distance between two subvectors is at most twice the larger norm.
        _check_overflow(4 * _squared_norms(subvectors))
        return subvectors.astype(np.int64, order="C")


def with_group_errors(codes: DataFrame, group_col: str) -> DataFrame:
    """Add ``<group_col>_error``, the sum of ``error`` per group. Null keys form one group."""
    keyed = materialize(codes).withColumn("_group", struct(group_col))
    group_stats = KeyStats.of(keyed, "_group", total="sum(error)")
    return group_stats.attach(keyed, f"total AS `{group_col}_error`").drop("_group")


def _filter_finite_embeddings(df: DataFrame) -> DataFrame:
    return df.where("forall(embedding, x -> abs(x) < double('infinity'))")


def _check_overflow(squared_errors: np.ndarray) -> None:
    if squared_errors.max(initial=0) > _MAX_SQUARED_ERROR:
        raise ValueError("squared distances would overflow 64 bits; lower the scale")


def _squared_norms(subvectors: np.ndarray) -> np.ndarray:
    return np.einsum("pvd,pvd->pv", subvectors, subvectors)
